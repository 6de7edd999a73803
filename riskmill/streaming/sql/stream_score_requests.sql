SELECT request_id, record_index, clinic_id, chd_probability, chd_prediction, risk_label
FROM ($request_risks) JOIN (SELECT DISTINCT request_id, clinic_id FROM api_requests) USING (request_id)
