WITH records AS (SELECT $inputs, ten_year_chd FROM ($cohort)),
types AS (UNPIVOT (SELECT lower(typeof(any_value(COLUMNS(*)))) FROM records) ON COLUMNS(*)),
counts AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM records) ON COLUMNS(*))
SELECT name AS column_name,
    CASE types.value WHEN 'integer' THEN 'int' WHEN 'varchar' THEN 'string' ELSE 'double' END AS data_type,
    row_count,
    counts.value AS present_count,
    row_count - present_count AS missing_count,
    100 * missing_count / row_count AS missing_pct,
    if(missing_count > 0, row_number() OVER (ORDER BY missing_count DESC, name), NULL)::INT AS missing_rank,
    row_count - (SELECT count(*) FROM (SELECT DISTINCT * FROM records)) AS duplicate_rows
FROM types JOIN counts USING (name), (SELECT count(*) AS row_count FROM records)
