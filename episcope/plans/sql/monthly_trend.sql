WITH {linelist}, {registry},
ev AS (
  SELECT make_date(yr, mo, 1) AS report_date, SUM(positive) AS new_cases, SUM(deceased) AS deaths
  FROM ll WHERE state IS NOT NULL GROUP BY state, yr, mo
  UNION ALL
  SELECT report_date, 1, 0 FROM registered WHERE report_date IS NOT NULL)
SELECT CAST(date_trunc('month', report_date) AS DATE) AS month, CAST(SUM(new_cases) AS BIGINT) AS cases,
       CAST(SUM(deaths) AS BIGINT) AS deaths
FROM ev GROUP BY 1
