WITH {panel},
v AS (
  SELECT 'state' AS dimension, state AS value,
         CAST(row_number() OVER (ORDER BY state) AS INTEGER) AS ordinal
  FROM (SELECT DISTINCT state FROM panel WHERE state IS NOT NULL)
  UNION ALL
  SELECT 'disease', disease,
         CAST(row_number() OVER (ORDER BY disease) AS INTEGER)
  FROM (SELECT DISTINCT disease FROM panel WHERE disease IS NOT NULL)
  UNION ALL
  SELECT 'year', CAST(year AS VARCHAR), CAST(row_number() OVER (ORDER BY year) AS INTEGER)
  FROM (SELECT DISTINCT year FROM panel WHERE year IS NOT NULL))
SELECT dimension, value, ordinal FROM v
