WITH {linelist}, {frame},
t AS (SELECT 'positive' AS model, positive AS class FROM ll WHERE case_classification_recode IS NOT NULL
      UNION ALL SELECT 'deceased', deceased FROM ll WHERE outcome_known = 1
      UNION ALL SELECT 'outbreak', outbreak FROM frame),
c AS (SELECT model, class, COUNT(*) AS n_class FROM t GROUP BY model, class)
SELECT model, CAST(class AS INTEGER) AS class, CAST(n_class AS BIGINT) AS n_class,
       SUM(n_class) OVER (PARTITION BY model) / (2.0 * n_class) AS weight
FROM c
