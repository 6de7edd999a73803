WITH RECURSIVE bundles AS ($current_bundle),
records AS (SELECT * FROM ($screening_records) WHERE $is_complete),
$bundle_scoring
SELECT screening_id, person_id, clinic_id, measured_at, $risk
FROM records JOIN scored USING (row_key)
