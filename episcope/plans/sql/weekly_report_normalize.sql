WITH c AS (
  SELECT DISTINCT disease,
         CASE WHEN CAST(epi_year AS VARCHAR) = 'nan' THEN NULL ELSE epi_year END AS ey,
         CASE WHEN CAST(epi_week AS VARCHAR) = 'nan' THEN NULL ELSE epi_week END AS ew,
         CASE WHEN CAST(confirmed_cases AS VARCHAR) = 'nan' THEN NULL ELSE confirmed_cases END AS cc,
         CASE WHEN CAST(suspected_cases AS VARCHAR) = 'nan' THEN NULL ELSE suspected_cases END AS sc,
         CASE WHEN CAST(deaths AS VARCHAR) = 'nan' THEN NULL ELSE deaths END AS dc
  FROM weekly_reports),
k AS (SELECT *, CAST(trunc(ey) AS INTEGER) AS y, CAST(trunc(ew) AS INTEGER) AS w
      FROM c WHERE ey IS NOT NULL AND ew IS NOT NULL AND ew BETWEEN 1 AND 52)
SELECT disease,
       CAST(make_date(y, 1, 4) + CAST((w - 1) * 7 - (isodow(make_date(y, 1, 4)) - 1) AS INTEGER) AS DATE) AS date,
       y AS year, w AS week,
       CAST(trunc(COALESCE(cc, 0)) AS BIGINT) AS confirmed,
       CAST(trunc(COALESCE(sc, 0)) AS BIGINT) AS suspected,
       CAST(trunc(COALESCE(dc, 0)) AS BIGINT) AS deaths
FROM k
