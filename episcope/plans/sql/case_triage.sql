WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY created_at) AS rn
                          FROM case_registrations) WHERE rn = 1),
s AS (SELECT r.*, list_distinct(list_filter(list_transform(symptoms,
                  lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))), lambda x: x IS NOT NULL)) AS sy,
             CASE WHEN st.hotspot THEN 1 ELSE 0 END AS hot,
             CASE age_group WHEN '0-14' THEN 0 WHEN '15-24' THEN 1 WHEN '25-64' THEN 2
                            WHEN '65+' THEN 3 ELSE 1 END AS age_ord
      FROM r LEFT JOIN states st ON r.state = st.state),
m AS (SELECT case_id,
        round_even(0.3 * len(sy) + 0.6 * len(list_filter(sy, lambda x: contains(x, 'bleed') OR contains(x, 'blood')))
                   + 0.5 * hot + 0.4 * COALESCE(rodent_contact, 0) + 0.4 * COALESCE(known_contact, 0) - 1.5, 2) AS d,
        round_even(0.5 * len(list_filter(sy, lambda x: contains(x, 'bleed') OR contains(x, 'blood')))
                   + 0.3 * age_ord - 1.2, 2) AS o
      FROM s)
SELECT case_id, d AS diagnosis_margin, o AS outcome_margin,
       CASE WHEN d > 0 THEN 'LIKELY' ELSE 'unlikely' END AS pred_label,
       CASE WHEN d > 0.8 THEN 'HIGH' WHEN d > 0 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       round_even(1.0 / (1.0 + exp(-abs(d))), 2) AS confidence,
       CASE WHEN d > 0.8 THEN 'Notify NCDC' WHEN d > 0 THEN 'Investigate' ELSE 'Monitor' END AS action,
       CASE WHEN o > 0 THEN 'elevated' ELSE 'lower' END AS severity
FROM m
