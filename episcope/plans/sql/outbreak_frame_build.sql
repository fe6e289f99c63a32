WITH {linelist}, {frame}
SELECT * FROM frame
