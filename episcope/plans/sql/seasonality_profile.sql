WITH {panel},
w AS (SELECT disease, week, AVG(confirmed) AS mean_confirmed FROM panel GROUP BY disease, week)
SELECT disease, week, mean_confirmed,
       CASE WHEN MAX(mean_confirmed) OVER (PARTITION BY disease) <> 0
            THEN mean_confirmed / MAX(mean_confirmed) OVER (PARTITION BY disease) END AS relative
FROM w
