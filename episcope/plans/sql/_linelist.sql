ll_rows AS (SELECT DISTINCT * FROM line_list),
ll_parsed AS (
  SELECT *,
    TRY_CAST(regexp_replace(date_report_years, '^\s+|\s+$', '', 'g') AS DOUBLE) AS yv,
    TRY_CAST(regexp_replace(date_report_months, '^\s+|\s+$', '', 'g') AS DOUBLE) AS mv,
    regexp_replace(State_new, '^\s+|\s+$', '', 'g') AS state_trim
  FROM ll_rows),
ll AS (
  SELECT p.*, CAST(floor(yv) AS INTEGER) AS yr,
    CAST(least(greatest(COALESCE(CASE WHEN isnan(mv) THEN NULL ELSE floor(mv) END, 6), 1), 12) AS INTEGER) AS mo,
    COALESCE(s.state, p.state_trim) AS state,
    CASE WHEN lower(case_classification_recode) = 'positive' THEN 1 ELSE 0 END AS positive,
    CASE WHEN outcome_case = 'Deceased' THEN 1 ELSE 0 END AS deceased,
    CASE WHEN outcome_case IN ('Recovered', 'Deceased') THEN 1 ELSE 0 END AS outcome_known,
    CASE WHEN s.hotspot THEN 1 ELSE 0 END AS hotspot
  FROM ll_parsed p LEFT JOIN states s ON lower(p.state_trim) = lower(s.state)
  WHERE yv IS NOT NULL AND NOT isnan(yv) AND abs(yv) < 1e9)
