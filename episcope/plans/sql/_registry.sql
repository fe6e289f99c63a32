rg_first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY created_at) AS rn
                            FROM case_registrations) WHERE rn = 1),
rg_files AS (SELECT case_id, COUNT(DISTINCT u.file_id) AS n_files
             FROM (SELECT case_id, unnest(files) AS u FROM case_records) GROUP BY case_id),
rg_docs AS (SELECT DISTINCT case_id FROM case_records),
registered AS (
  SELECT r.case_id, r.report_date, r.state, r.lga, r.disease,
         CAST(len(list_distinct(list_filter(list_transform(r.symptoms,
              lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))), lambda x: x IS NOT NULL))) AS INTEGER) AS n_symptoms,
         CASE WHEN d.case_id IS NOT NULL THEN 1 ELSE 0 END AS has_documents,
         CAST(COALESCE(f.n_files, 0) AS INTEGER) AS n_files, r.created_at
  FROM rg_first r LEFT JOIN rg_docs d USING (case_id) LEFT JOIN rg_files f USING (case_id))
