WITH RECURSIVE bundles AS (SELECT * FROM model_bundles),
records AS (SELECT * FROM ($screening_records) WHERE $is_complete),
$bundle_scoring,
deployed AS (
    SELECT row_key, bundle_id AS current_id, probability >= cutoff AS flagged
    FROM scored SEMI JOIN ($current_bundle) USING (bundle_id)
)
SELECT bundle_id, model_name, bundle_id = current_id AS is_current, count(*) AS screening_count,
    avg(probability) AS mean_probability,
    count(*) FILTER (probability >= cutoff) AS high_risk,
    count(*) FILTER (probability >= cutoff AND NOT flagged) AS only_this,
    count(*) FILTER (probability < cutoff AND flagged) AS only_current
FROM scored JOIN deployed USING (row_key)
GROUP BY ALL
