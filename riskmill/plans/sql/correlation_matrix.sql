WITH cells AS (
    SELECT patient_id, name, if(name = 'ten_year_chd' AND value NOT IN (0, 1), NULL, value) AS value,
        list_position([
            'age', 'education', 'cigs_per_day', 'bp_meds', 'prevalent_stroke', 'prevalent_hyp',
            'diabetes', 'tot_chol', 'sys_bp', 'dia_bp', 'bmi', 'heart_rate', 'glucose', 'ten_year_chd'
        ], name) AS place
    FROM ($cohort) UNPIVOT INCLUDE NULLS (value FOR name IN ($numeric_inputs, ten_year_chd))
)
SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS pair_rows,
    nullif(corr(a.value, b.value), 'nan'::DOUBLE) AS r
FROM cells a JOIN cells b ON a.patient_id = b.patient_id AND a.place < b.place
GROUP BY ALL
