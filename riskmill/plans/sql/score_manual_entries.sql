WITH RECURSIVE bundles AS (SELECT * REPLACE (0.18e0 AS threshold) FROM ($current_bundle)),
records AS (
    SELECT * REPLACE (
        CASE WHEN lower(trim(sex, ' ')) IN ('m', 'male', '1') THEN 'M'
            WHEN lower(trim(sex, ' ')) IN ('f', 'female', '0') THEN 'F' END AS sex,
        CASE WHEN lower(trim(is_smoking, ' ')) IN ('yes', '1') THEN 'YES'
            WHEN lower(trim(is_smoking, ' ')) IN ('no', '0') THEN 'NO' END AS is_smoking,
        coalesce(education, 2) AS education,
        coalesce(cigs_per_day, 0) AS cigs_per_day,
        coalesce(bp_meds, 0) AS bp_meds,
        coalesce(prevalent_stroke, 0) AS prevalent_stroke,
        coalesce(prevalent_hyp, 0) AS prevalent_hyp,
        coalesce(diabetes, 0) AS diabetes,
        coalesce(tot_chol, 200) AS tot_chol,
        coalesce(sys_bp, 120) AS sys_bp,
        coalesce(dia_bp, 80) AS dia_bp,
        coalesce(bmi, 25) AS bmi,
        coalesce(heart_rate, 75) AS heart_rate,
        coalesce(glucose, 85) AS glucose
    ), (13 - list_count([$numeric_inputs]) - (age IS NULL)::INT)::INT AS defaults_used
    FROM ($screening_records)
),
$bundle_scoring
SELECT screening_id, sex, is_smoking, defaults_used, $risk
FROM records
LEFT JOIN scored ON scored.row_key = if(age || sex || is_smoking IS NULL, NULL, records.row_key)
