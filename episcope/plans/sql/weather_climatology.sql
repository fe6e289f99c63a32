WITH {weather},
s AS (SELECT state, week, AVG(temp_mean) AS temp_mean, AVG(rainfall_sum) AS rainfall_sum
      FROM wx_weekly GROUP BY state, week)
SELECT state, CAST(week AS INTEGER) AS week, temp_mean, rainfall_sum FROM s
UNION ALL
SELECT NULL, CAST(week AS INTEGER), AVG(temp_mean), AVG(rainfall_sum) FROM s GROUP BY week
