WITH {panel}, {weather},
c AS (SELECT disease, year, week, CAST(SUM(confirmed) AS DOUBLE) AS cases
      FROM panel GROUP BY disease, year, week),
r AS (SELECT year, week, AVG(rainfall_sum) AS rain FROM wx_weekly GROUP BY year, week),
j AS (SELECT c.disease, c.cases, r.rain FROM c JOIN r USING (year, week))
SELECT disease, COUNT(*) AS weeks,
       CASE WHEN corr(cases, rain) IS NULL OR isnan(corr(cases, rain)) THEN NULL
            ELSE round_even(corr(cases, rain), 3) END AS r
FROM j GROUP BY disease
