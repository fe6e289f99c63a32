wx_payload AS (
  SELECT location, state, requested_at,
         CAST(json_extract(body, '$.daily.time') AS VARCHAR[]) AS t,
         CAST(json_extract(body, '$.daily.temperature_2m_mean') AS DOUBLE[]) AS tm,
         CAST(json_extract(body, '$.daily.precipitation_sum') AS DOUBLE[]) AS pr
  FROM weather_payloads
  WHERE json_valid(body) AND json_extract(body, '$.daily.time') IS NOT NULL),
wx_days AS (
  SELECT location, state, requested_at, TRY_CAST(unnest(t) AS DATE) AS day,
         unnest(tm) AS temp_mean, unnest(pr) AS rain
  FROM wx_payload),
wx_daily AS (
  SELECT location, state, day, temp_mean, rain FROM (
    SELECT *, row_number() OVER (PARTITION BY location, day
                                 ORDER BY requested_at DESC, temp_mean DESC NULLS LAST,
                                          rain DESC NULLS LAST, state DESC) AS rn
    FROM wx_days WHERE day IS NOT NULL) WHERE rn = 1),
wx_state_day AS (
  SELECT state, day, AVG(temp_mean) AS temp, AVG(rain) AS rain
  FROM wx_daily GROUP BY state, day),
wx_weekly AS (
  SELECT CAST(isoyear(day) AS INTEGER) AS year, CAST(weekofyear(day) AS INTEGER) AS week, state,
         AVG(temp) AS temp_mean, COALESCE(SUM(rain), 0.0) AS rainfall_sum
  FROM wx_state_day WHERE weekofyear(day) <= 52 GROUP BY ALL)
