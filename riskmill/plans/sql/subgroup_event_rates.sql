SELECT
    CASE WHEN age <= 40 THEN 'age_lt40' WHEN age <= 50 THEN 'age_40_50'
        WHEN age <= 60 THEN 'age_50_60' ELSE 'age_60plus' END AS age_band,
    if(lower(trim(sex, ' ')) IN ('m', 'male', '1'), 1, 0) AS sex_m,
    if(lower(trim(is_smoking, ' ')) IN ('yes', '1'), 1, 0) AS is_smoking_yes,
    count(*) AS patient_count,
    sum(ten_year_chd)::BIGINT AS event_count,
    avg(ten_year_chd) AS event_rate,
    avg(sys_bp - dia_bp) AS mean_pulse_pressure
FROM ($cohort)
WHERE ten_year_chd IN (0, 1) AND age > 0 AND age <= 100
GROUP BY ALL
