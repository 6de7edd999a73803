SELECT person_id, screening_id, clinic_id, chd_probability, chd_prediction, risk_label
FROM ($screening_risks)
WHERE person_id IS NOT NULL AND measured_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY measured_at DESC, screening_id DESC) = 1
