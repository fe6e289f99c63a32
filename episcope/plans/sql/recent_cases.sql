WITH {registry}
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, case_id DESC) AS INTEGER) AS rank,
       case_id, created_at, report_date, state, lga, disease, n_symptoms, has_documents
FROM registered ORDER BY created_at DESC, case_id DESC LIMIT 25
