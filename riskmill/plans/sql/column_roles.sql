SELECT name AS column_name,
    value AS distinct_count,
    if(value < 5, 'categorical', 'continuous') AS inferred_role,
    CASE
        WHEN name = 'ten_year_chd' THEN 'target'
        WHEN name IN (SELECT column_name FROM (DESCRIBE SELECT $measures FROM patients))
            THEN 'continuous'
        ELSE 'categorical'
    END AS configured_role,
    row_number() OVER (ORDER BY value, name)::INT AS count_rank
FROM (UNPIVOT (SELECT count(DISTINCT COLUMNS(* EXCLUDE (patient_id))) FROM ($cohort)) ON COLUMNS(*))
