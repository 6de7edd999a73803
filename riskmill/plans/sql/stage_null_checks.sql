WITH RECURSIVE bundles AS ($current_bundle),
records AS ($screening_records),
$bundle_scoring,
cells AS (
    SELECT row_key, name, missing
    FROM (SELECT row_key, COLUMNS(* EXCLUDE (row_key)) IS NULL FROM records)
        UNPIVOT (missing FOR name IN ($inputs))
),
stages AS (
    SELECT 'raw' AS stage, * FROM cells
    UNION ALL
    SELECT 'filled', row_key, name, missing AND name NOT IN (SELECT unnest(fill_values).field_name FROM bundles)
    FROM cells
    UNION ALL
    SELECT 'prepared', row_key, feature, z IS NULL FROM prepared
)
SELECT stage, count(DISTINCT row_key) AS row_count, count(DISTINCT name)::INT AS column_count,
    count(*) FILTER (missing) AS missing_cells,
    count(DISTINCT row_key) FILTER (missing) AS rows_affected,
    missing_cells = 0 AS passed
FROM stages GROUP BY stage
