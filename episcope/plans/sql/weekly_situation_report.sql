WITH {panel},
by_state AS (SELECT disease, year, week, state, min(date) AS d, sum(confirmed) AS c, sum(deaths) AS x FROM panel GROUP BY ALL),
weeks AS (SELECT disease, year, week, min(d) AS d, CAST(sum(c) AS BIGINT) AS c, CAST(sum(x) AS BIGINT) AS x,
                 count(*) FILTER (c > 0) AS affected FROM by_state GROUP BY ALL),
totals AS (SELECT w.*,
  (SELECT CAST(sum(v.c) AS BIGINT) FROM weeks v WHERE v.disease = w.disease AND v.year = w.year AND v.week <= w.week) AS yc,
  (SELECT CAST(sum(v.x) AS BIGINT) FROM weeks v WHERE v.disease = w.disease AND v.year = w.year AND v.week <= w.week) AS yx,
  (SELECT max(v.c) FROM weeks v WHERE v.disease = w.disease AND v.d = w.d - 7) AS previous,
  (SELECT CAST(sum(v.c) AS BIGINT) FROM weeks v WHERE v.disease = w.disease AND v.year = w.year - 1 AND v.week <= w.week) AS last_year
  FROM weeks w)
SELECT disease, year, week, c AS confirmed, x AS deaths, affected AS states_affected, yc AS ytd_confirmed, yx AS ytd_deaths,
       {cfr:yx,yc,4,1} AS ytd_cfr, previous AS previous_week, last_year AS ytd_last_year
FROM totals
