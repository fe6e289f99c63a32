WITH {linelist}
SELECT serial, yr, mo, CAST(12 * yr + mo AS INTEGER) AS ord, state, positive, deceased, outcome_known
FROM ll
