WITH {linelist}, {frame}, {latest}
SELECT state, yr, mo, confirmed, trend, last_report FROM latest
