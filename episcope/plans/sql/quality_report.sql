WITH t AS (SELECT COUNT(*) AS n FROM weekly_counts),
d AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM weekly_counts)),
c AS (
  SELECT 'null:disease' AS "check", COUNT(*) FILTER (WHERE disease IS NULL) AS violations FROM weekly_counts
  UNION ALL SELECT 'null:date', COUNT(*) FILTER (WHERE date IS NULL) FROM weekly_counts
  UNION ALL SELECT 'null:year', COUNT(*) FILTER (WHERE year IS NULL) FROM weekly_counts
  UNION ALL SELECT 'null:week', COUNT(*) FILTER (WHERE week IS NULL) FROM weekly_counts
  UNION ALL SELECT 'null:state', COUNT(*) FILTER (WHERE state IS NULL) FROM weekly_counts
  UNION ALL SELECT 'null:lga', COUNT(*) FILTER (WHERE lga IS NULL) FROM weekly_counts
  UNION ALL SELECT 'null:suspected', COUNT(*) FILTER (WHERE suspected IS NULL) FROM weekly_counts
  UNION ALL SELECT 'null:confirmed', COUNT(*) FILTER (WHERE confirmed IS NULL) FROM weekly_counts
  UNION ALL SELECT 'null:deaths', COUNT(*) FILTER (WHERE deaths IS NULL) FROM weekly_counts
  UNION ALL SELECT 'null:is_outbreak', COUNT(*) FILTER (WHERE is_outbreak IS NULL) FROM weekly_counts
  UNION ALL SELECT 'suspected_negative', COUNT(*) FILTER (WHERE suspected < 0) FROM weekly_counts
  UNION ALL SELECT 'confirmed_gt_suspected', COUNT(*) FILTER (WHERE confirmed > suspected) FROM weekly_counts
  UNION ALL SELECT 'deaths_gt_confirmed', COUNT(*) FILTER (WHERE deaths > confirmed) FROM weekly_counts
  UNION ALL SELECT 'repeated_rows', (SELECT n FROM t) - (SELECT n FROM d))
SELECT "check", CAST(violations AS BIGINT) AS violations,
       CASE WHEN (SELECT n FROM t) > 0 THEN violations / (SELECT n FROM t) ELSE 0.0 END AS share
FROM c
