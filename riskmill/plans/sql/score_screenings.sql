SELECT screening_id, bundle_id, model_name, chd_probability, chd_prediction, risk_label
FROM (SELECT DISTINCT screening_id FROM screenings)
LEFT JOIN ($screening_risks) USING (screening_id), ($current_bundle)
