WITH memberships AS (
    SELECT model_name, list(split_name) AS splits FROM model_scores GROUP BY model_name, patient_id
)
SELECT model_name, split_a, split_b,
    count(*) FILTER (split_a IN splits) AS ids_a,
    count(*) FILTER (split_b IN splits) AS ids_b,
    count(*) FILTER (split_a IN splits AND split_b IN splits) AS shared_ids,
    shared_ids = 0 AS passed
FROM memberships, (VALUES ('train', 'val'), ('train', 'test'), ('val', 'test')) pairs(split_a, split_b)
GROUP BY model_name, split_a, split_b
