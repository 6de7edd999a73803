WITH $request_checks,
accepted AS (
    SELECT request_id, record_index, field_name, coalesce(value, default_value) AS value
    FROM fields ANTI JOIN errors USING (request_id)
)
SELECT * REPLACE (if(sex = 1, 'M', 'F') AS sex, if(is_smoking = 1, 'YES', 'NO') AS is_smoking)
FROM accepted PIVOT (any_value(value) FOR field_name IN ($inputs))
