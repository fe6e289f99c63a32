WITH t AS (SELECT * FROM (SELECT DISTINCT * FROM notifications) ORDER BY ts DESC, id DESC LIMIT 1000)
SELECT CAST(ts AS DATE) AS day, COUNT(*) AS alerts FROM t GROUP BY 1
