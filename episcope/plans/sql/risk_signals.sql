WITH {linelist}, {frame}, {latest}, {ranking}
SELECT disease, state AS location, 'HIGH' AS severity,
       printf('Outbreak risk HIGH in %s: %d confirmed cases in the latest month', state, recent) AS message
FROM ranking WHERE level = 'HIGH'
