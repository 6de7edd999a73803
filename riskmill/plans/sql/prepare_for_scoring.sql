WITH RECURSIVE bundles AS ($current_bundle),
records AS ($screening_records),
$bundle_scoring
SELECT *
FROM (SELECT row_key AS screening_id, feature, z FROM prepared) PIVOT (any_value(z) FOR feature IN (
    age, education, cigs_per_day, bp_meds, prevalent_stroke, prevalent_hyp, diabetes, tot_chol, bmi,
    heart_rate, glucose, sex_m, is_smoking_yes, pulse_pressure, age_40_50, age_50_60, age_60plus,
    is_obese, is_overweight, smoking_intensity
))
