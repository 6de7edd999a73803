WITH coded AS (
    SELECT * REPLACE (
        CASE WHEN lower(trim(sex, ' ')) IN ('m', 'male', '1') THEN 1
            WHEN lower(trim(sex, ' ')) IN ('f', 'female', '0') THEN 0
            WHEN sex IS NOT NULL THEN 'inf'::DOUBLE END AS sex,
        CASE WHEN lower(trim(is_smoking, ' ')) IN ('yes', '1') THEN 1
            WHEN lower(trim(is_smoking, ' ')) IN ('no', '0') THEN 0
            WHEN is_smoking IS NOT NULL THEN 'inf'::DOUBLE END AS is_smoking
    )
    FROM ($distinct_screenings)
),
checked AS (
    SELECT screening_id, field_name, value IS NULL AND default_value IS NOT NULL AS defaulted,
        if(
            value IS NULL,
            default_value IS NULL,
            value NOT BETWEEN min_value AND max_value OR (is_whole AND value <> floor(value))
        ) AS failed
    FROM coded UNPIVOT INCLUDE NULLS (value FOR field_name IN ($inputs))
    JOIN field_rules USING (field_name)
)
SELECT screening_id, NOT bool_or(failed) AS is_valid,
    coalesce(string_agg(field_name, ',' ORDER BY field_name) FILTER (failed), '') AS failed_fields,
    (count(*) FILTER (defaulted))::INT AS defaults_used
FROM checked GROUP BY screening_id
