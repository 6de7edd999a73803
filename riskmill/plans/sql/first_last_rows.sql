SELECT side, row_number() OVER (PARTITION BY side ORDER BY patient_id)::INT AS row_no, * EXCLUDE (side)
FROM (
    (SELECT 'first' AS side, * FROM ($cohort) ORDER BY patient_id LIMIT 5)
    UNION ALL
    (SELECT 'last', * FROM ($cohort) ORDER BY patient_id DESC LIMIT 5)
)
