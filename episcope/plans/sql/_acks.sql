nt_rows AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, message DESC) AS rn
                           FROM (SELECT DISTINCT * FROM notifications)) WHERE rn = 1),
nt_first AS (SELECT notification_id AS id, MIN(acked_at) AS acked_at FROM acknowledgements GROUP BY 1),
acked AS (
  SELECT n.id, n.ts, n.disease, n.location, n.severity, n.recipient, n.status,
         CASE WHEN n.acknowledged = 1 OR a.acked_at IS NOT NULL THEN 1 ELSE 0 END AS acknowledged,
         a.acked_at
  FROM nt_rows n LEFT JOIN nt_first a USING (id))
