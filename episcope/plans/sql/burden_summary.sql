WITH {panel},
s AS (SELECT disease, CAST(SUM(suspected) AS BIGINT) AS suspected,
             CAST(SUM(confirmed) AS BIGINT) AS confirmed, CAST(SUM(deaths) AS BIGINT) AS deaths
      FROM panel GROUP BY disease)
SELECT disease, suspected, confirmed, deaths, {cfr:deaths,confirmed,1,100} AS cfr_pct FROM s
