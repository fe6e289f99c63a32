WITH {acks}
SELECT * FROM acked
