WITH r AS (SELECT DISTINCT * FROM daily_reports),
p AS (SELECT disease, upper(regexp_replace(location, '^\s+|\s+$', '', 'g')) AS location,
             CAST(TRY_STRPTIME(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) AS d,
             new_cases, new_deaths
      FROM r),
k AS (SELECT disease, location, CAST(isoyear(d) AS INTEGER) AS year,
             CAST(weekofyear(d) AS INTEGER) AS week, new_cases, new_deaths
      FROM p WHERE d IS NOT NULL AND weekofyear(d) <= 52),
g AS (SELECT disease, location, year, week,
             greatest(COALESCE(SUM(new_cases), 0), 0) AS c,
             greatest(COALESCE(SUM(new_deaths), 0), 0) AS dd
      FROM k GROUP BY disease, location, year, week)
SELECT disease, location,
       CAST(make_date(year, 1, 4) + CAST((week - 1) * 7 - (isodow(make_date(year, 1, 4)) - 1) AS INTEGER) AS DATE) AS date,
       year, week, CAST(trunc(c) AS BIGINT) AS confirmed, CAST(0 AS BIGINT) AS suspected,
       CAST(trunc(dd) AS BIGINT) AS deaths
FROM g
