fr_months AS (
  SELECT state, yr, mo, CAST(12 * yr + mo AS INTEGER) AS ord,
         CAST(SUM(positive) AS BIGINT) AS confirmed, CAST(COUNT(*) AS BIGINT) AS reports,
         MAX(hotspot) AS hotspot
  FROM ll WHERE state IS NOT NULL GROUP BY state, yr, mo),
fr_cut AS (SELECT state, quantile_cont(confirmed, 0.7) AS q FROM fr_months GROUP BY state),
fr_all AS (
  SELECT m.*,
    CASE WHEN round_even(CAST(m.confirmed AS DOUBLE), 9) > round_even(greatest(c.q, 3.0), 9)
         THEN 1 ELSE 0 END AS outbreak,
    CAST(lag(confirmed, 1) OVER w AS DOUBLE) AS lag1,
    CAST(lag(confirmed, 2) OVER w AS DOUBLE) AS lag2,
    AVG(confirmed) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS roll3,
    row_number() OVER w AS rn
  FROM fr_months m JOIN fr_cut c USING (state)
  WINDOW w AS (PARTITION BY state ORDER BY ord)),
frame AS (
  SELECT state, yr, mo, ord, confirmed, reports, lag1, lag2, roll3, lag1 - lag2 AS trend,
         outbreak, CAST(hotspot AS INTEGER) AS hotspot, sin(2 * pi() * mo / 12) AS sin,
         cos(2 * pi() * mo / 12) AS cos
  FROM fr_all WHERE rn > 2)
