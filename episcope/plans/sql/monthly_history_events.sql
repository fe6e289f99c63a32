WITH {linelist}
SELECT state, make_date(yr, mo, 1) AS report_date, 'lassa_fever' AS disease,
       CAST(SUM(positive) AS BIGINT) AS new_cases, CAST(SUM(deceased) AS BIGINT) AS deaths,
       'historical' AS source
FROM ll WHERE state IS NOT NULL GROUP BY state, yr, mo
