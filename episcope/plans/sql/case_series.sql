WITH {panel},
s AS (
  SELECT date, MIN(week) AS week, CAST(SUM(confirmed) AS BIGINT) AS confirmed,
         CAST(SUM(suspected) AS BIGINT) AS suspected, CAST(SUM(deaths) AS BIGINT) AS deaths
  FROM panel WHERE disease = 'lassa_fever' GROUP BY date)
SELECT date, week, confirmed AS cases, confirmed, suspected, deaths,
       {cfr:deaths,confirmed,4,1} AS cfr
FROM s
