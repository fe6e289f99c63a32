WITH {linelist}, {frame}
SELECT state, make_date(yr, mo, 1) AS month, confirmed,
       round_even(-1.0 + 0.05 * confirmed + 0.1 * COALESCE(trend, 0) + 0.5 * hotspot, 6) AS margin,
       round_even(-1.0 + 0.05 * confirmed + 0.1 * COALESCE(trend, 0) + 0.5 * hotspot, 6) > 0 AS flagged
FROM frame
