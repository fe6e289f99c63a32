WITH {linelist}, {registry},
h AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT state, yr, mo FROM ll WHERE state IS NOT NULL)),
g AS (SELECT COUNT(*) AS n FROM registered),
a AS (SELECT least(COUNT(*), 1000) AS n FROM (SELECT DISTINCT * FROM notifications)),
c AS (SELECT COUNT(*) AS n, COALESCE(SUM(len(files)), 0) AS f FROM case_records)
SELECT CAST(COUNT(*) AS BIGINT) AS cases, CAST(SUM(positive) AS BIGINT) AS positives,
       CAST(COUNT(DISTINCT state) AS BIGINT) AS states, CAST(MIN(yr) AS INTEGER) AS first_year,
       CAST(MAX(yr) AS INTEGER) AS last_year, CAST((SELECT n FROM h) + (SELECT n FROM g) AS BIGINT) AS events,
       CAST((SELECT n FROM g) AS BIGINT) AS registrations, CAST((SELECT n FROM a) AS BIGINT) AS alerts,
       CAST((SELECT n FROM c) AS BIGINT) AS records, CAST((SELECT f FROM c) AS BIGINT) AS files
FROM ll
