lt_rows AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY ord DESC) AS rn FROM frame),
lt_last AS (SELECT make_date(CAST(max_by(yr, 12 * yr + mo) AS INTEGER),
                             CAST(max_by(mo, 12 * yr + mo) AS INTEGER), 1) AS last_report FROM ll),
latest AS (SELECT state, yr, mo, confirmed, trend, hotspot, (SELECT last_report FROM lt_last) AS last_report
           FROM lt_rows WHERE rn = 1)
