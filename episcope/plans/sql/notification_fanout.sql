WITH {linelist}, {frame}, {latest}, {ranking},
r AS (SELECT DISTINCT email FROM recipients WHERE email IS NOT NULL)
SELECT k.disease, k.state AS location, k.level AS severity,
       printf('[%s] %s outbreak signal — %s', k.level, k.disease, k.state) AS subject,
       r.email AS recipient, 'Dashboard' AS method, 'Delivered' AS status, 0 AS acknowledged
FROM ranking k CROSS JOIN r WHERE k.level IN ('HIGH', 'MEDIUM')
