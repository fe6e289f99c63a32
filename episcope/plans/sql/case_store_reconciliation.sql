WITH valid AS (
  SELECT DISTINCT case_id, ts, state, lga, disease, risk_level, symptoms, report_date
  FROM case_events
  WHERE case_id IS NOT NULL AND TRY_CAST(trim(ts) AS TIMESTAMP) IS NOT NULL),
regs AS (SELECT DISTINCT case_id, state, lga, disease, strftime(report_date, '%Y-%m-%d') AS day FROM case_registrations),
ids AS (SELECT case_id FROM regs UNION SELECT case_id FROM case_records UNION SELECT case_id FROM valid),
compared AS (
  SELECT v.case_id, count(*) AS events,
         bool_or(r.day IS NULL OR (v.state, v.lga, v.disease, v.report_date) <> (r.state, r.lga, r.disease, r.day)) AS differs
  FROM valid v LEFT JOIN regs r USING (case_id) GROUP BY v.case_id)
SELECT i.case_id, r.case_id IS NOT NULL AS registered,
       i.case_id IN (SELECT case_id FROM case_records) AS has_record, COALESCE(c.events, 0) AS events,
       CASE WHEN r.case_id IS NULL THEN 'unregistered' WHEN c.events IS NULL THEN 'unpublished'
            WHEN c.differs THEN 'mismatch' ELSE 'complete' END AS status
FROM ids i LEFT JOIN regs r USING (case_id) LEFT JOIN compared c USING (case_id)
