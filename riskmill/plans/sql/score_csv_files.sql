WITH RECURSIVE bundles AS ($current_bundle),
sources AS (
    SELECT field_name, CASE
        WHEN field_name = 'age' THEN ['age', 'age_40_50', 'age_50_60', 'age_60plus']
        WHEN field_name = 'sex' THEN ['sex_m']
        WHEN field_name = 'is_smoking' THEN ['is_smoking_yes', 'smoking_intensity']
        WHEN field_name = 'cigs_per_day' THEN ['cigs_per_day', 'smoking_intensity']
        WHEN field_name = 'bmi' THEN ['bmi', 'is_obese', 'is_overweight']
        WHEN field_name IN ('sys_bp', 'dia_bp') THEN ['pulse_pressure']
        ELSE [field_name] END AS feeds
    FROM field_rules
),
lacking AS (
    SELECT file_id, flatten(list(feeds)) AS zeroed
    FROM (SELECT DISTINCT file_id, names FROM ($csv_cells)), sources
    WHERE NOT list_contains(names, field_name)
    GROUP BY file_id
),
records AS (
    SELECT *, [file_id, line_no] AS row_key FROM ($load_csv_files) LEFT JOIN lacking USING (file_id)
),
$bundle_scoring
SELECT file_id, line_no,
    CASE WHEN status = 'bad' THEN 'bad' WHEN probability IS NULL THEN 'incomplete' ELSE 'scored' END AS status,
    $risk
FROM (SELECT * REPLACE (if(status = 'ok', row_key, NULL) AS row_key) FROM records)
LEFT JOIN scored USING (row_key)
