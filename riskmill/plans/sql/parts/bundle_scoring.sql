-- Defines `prepared` and `scored` for each row of `bundles` and each of `records`. A record has the
-- inputs, a `row_key` and a list of the features that are `zeroed` before scaling.
derived AS (
    SELECT bundle_id, row_key, zeroed, $features
    FROM (
        SELECT * REPLACE ($filled_inputs)
        FROM records, (SELECT bundle_id, map_from_entries(fill_values) AS fills FROM bundles)
    )
),
prepared AS (
    SELECT bundle_id, row_key, feature, weight, (CASE
        WHEN list_contains(zeroed, feature) THEN 0
        WHEN value < lower_fence THEN lower_fence
        WHEN value > upper_fence THEN upper_fence
        ELSE value END - center) / spread AS z
    FROM derived
        UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (bundle_id, row_key, zeroed))))
    JOIN (SELECT bundle_id, unnest(features, recursive := true) FROM bundles) USING (bundle_id, feature)
),
nodes AS (SELECT bundle_id, unnest(tree_nodes, recursive := true) FROM bundles),
visited AS (
    SELECT bundle_id, row_key, tree_no, node_no FROM records, nodes WHERE node_no = 1
    UNION ALL
    SELECT bundle_id, row_key, tree_no, if(z <= cut, left_no, right_no)
    FROM visited
    JOIN nodes USING (bundle_id, tree_no, node_no)
    JOIN prepared USING (bundle_id, row_key, feature)
),
terms AS (
    SELECT bundle_id, row_key, weight * z AS term FROM prepared
    UNION ALL
    SELECT bundle_id, row_key, leaf_value
    FROM visited JOIN nodes USING (bundle_id, tree_no, node_no)
    WHERE feature IS NULL
),
scored AS (
    SELECT bundle_id, model_name, row_key,
        coalesce(threshold, 0.5) AS cutoff,
        intercept + total AS margin,
        1 / (1 + exp(-margin)) AS raw,
        coalesce(1 / (1 + exp(-(platt_intercept + platt_slope * raw))), raw) AS probability
    FROM (
        SELECT bundle_id, row_key, if(count(term) = count(*), sum(term), NULL) AS total
        FROM terms GROUP BY ALL
    )
    JOIN bundles USING (bundle_id)
)
