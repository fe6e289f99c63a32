WITH {panel}
SELECT disease, COUNT(*) AS rows, MIN(date) AS first_date, MAX(date) AS last_date,
       COUNT(DISTINCT state) AS states, CAST(SUM(confirmed) AS BIGINT) AS confirmed_total,
       SUM(confirmed) / COUNT(DISTINCT year) AS confirmed_per_year,
       COUNT(*) FILTER (WHERE is_outbreak = 1) AS outbreak_weeks
FROM panel GROUP BY disease
