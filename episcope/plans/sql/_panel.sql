panel_raw AS (SELECT DISTINCT * FROM weekly_counts),
panel_valid AS (
  SELECT *, CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) AS d
  FROM panel_raw
  WHERE disease IS NOT NULL AND state IS NOT NULL
    AND regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
    AND TRY_STRPTIME(date, '%Y-%m-%d') IS NOT NULL),
panel_sums AS (
  SELECT disease, state, d AS date,
         CAST(COALESCE(SUM(suspected), 0) AS BIGINT) AS suspected,
         CAST(COALESCE(SUM(confirmed), 0) AS BIGINT) AS confirmed,
         CAST(COALESCE(SUM(deaths), 0) AS BIGINT) AS deaths,
         CASE WHEN MAX(is_outbreak) > 0 THEN 1 ELSE 0 END AS is_outbreak
  FROM panel_valid GROUP BY disease, state, d),
panel AS (
  SELECT disease, state, date, CAST(isoyear(date) AS INTEGER) AS year,
         CAST(weekofyear(date) AS INTEGER) AS week, suspected, confirmed, deaths,
         {cfr:deaths,confirmed,4,1} AS cfr, is_outbreak
  FROM panel_sums)
