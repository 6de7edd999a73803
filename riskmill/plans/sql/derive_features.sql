SELECT patient_id, $features FROM ($cohort)
