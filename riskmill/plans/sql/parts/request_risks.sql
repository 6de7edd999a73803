WITH RECURSIVE bundles AS ($current_bundle),
records AS (
    SELECT *, [request_id, record_index] AS row_key, []::TEXT[] AS zeroed FROM ($parse_api_requests)
),
$bundle_scoring
SELECT request_id, record_index, 'scored' AS status, model_name, round(cutoff, 3) AS threshold, $risk
FROM records JOIN scored USING (row_key)
