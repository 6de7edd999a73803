WITH RECURSIVE bundles AS (
    SELECT * FROM model_bundles WHERE model_name = 'logistic' ORDER BY saved_at DESC, bundle_id DESC LIMIT 1
),
records AS (SELECT *, patient_id AS row_key, []::TEXT[] AS zeroed FROM ($cohort) WHERE $is_complete),
$bundle_scoring
SELECT row_key AS patient_id, feature, z AS prepared_value,
    weight * (z - avg(z) OVER (PARTITION BY feature)) AS contribution,
    (SELECT avg(margin) FROM scored) AS base_value
FROM prepared
