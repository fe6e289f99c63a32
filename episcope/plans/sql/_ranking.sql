rk_m AS (SELECT *, round_even(-1.0 + 0.05 * confirmed + 0.1 * COALESCE(trend, 0) + 0.5 * hotspot, 6) AS margin
         FROM latest),
rk_p AS (SELECT *, (rank() OVER (ORDER BY margin) + (COUNT(*) OVER (PARTITION BY margin) - 1) / 2.0)
                   / COUNT(*) OVER () AS pct FROM rk_m),
ranking AS (
  SELECT 'lassa_fever' AS disease, state, margin, pct,
         CASE WHEN pct >= 0.75 THEN 'HIGH' WHEN pct >= 0.40 THEN 'MEDIUM' ELSE 'LOW' END AS level,
         0.5 + 0.49 * pct AS confidence,
         CASE WHEN trend > 0 THEN '↑' WHEN trend < 0 THEN '↓' ELSE '→' END AS arrow,
         CASE WHEN pct >= 0.75 THEN 'Notify NCDC' WHEN pct >= 0.40 THEN 'Investigate' ELSE 'Monitor' END AS action,
         confirmed AS recent
  FROM rk_p)
