SELECT patient_id, min(patient_id) OVER copies AS first_patient_id, row_number() OVER copies - 1 AS copy_no
FROM ($cohort)
WINDOW copies AS (PARTITION BY $inputs, ten_year_chd ORDER BY patient_id)
QUALIFY copy_no > 0
