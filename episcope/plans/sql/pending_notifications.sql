WITH {acks}
SELECT recipient, severity, COUNT(*) AS pending, MIN(ts) AS oldest
FROM acked WHERE acknowledged = 0 GROUP BY recipient, severity
