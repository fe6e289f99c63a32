WITH t AS (SELECT * FROM (SELECT DISTINCT * FROM notifications) ORDER BY ts DESC, id DESC LIMIT 25)
SELECT CAST(row_number() OVER (ORDER BY ts DESC, id DESC) AS INTEGER) AS rank, id, ts, disease,
       location, severity, recipient, method, status, acknowledged
FROM t
