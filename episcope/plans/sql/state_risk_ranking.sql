WITH {linelist}, {frame}, {latest}, {ranking}
SELECT * FROM ranking
