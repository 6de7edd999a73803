-- Judges the features in `derived`, which has one row per patient.
WITH numbered AS (
    SELECT patient_id, feature, value, list_position([
        'age', 'education', 'cigs_per_day', 'bp_meds', 'prevalent_stroke', 'prevalent_hyp',
        'diabetes', 'tot_chol', 'bmi', 'heart_rate', 'glucose', 'sex_m', 'is_smoking_yes',
        'pulse_pressure', 'age_40_50', 'age_50_60', 'age_60plus', 'is_obese', 'is_overweight',
        'smoking_intensity'
    ], feature) AS feature_no
    FROM derived UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (patient_id))))
),
variances AS (SELECT feature, feature_no, var_samp(value) AS variance FROM numbered GROUP BY ALL),
varying AS (
    SELECT * FROM numbered WHERE feature IN (SELECT feature FROM variances WHERE variance >= 0.01)
),
pairs AS (
    SELECT later.feature, abs(corr(later.value, earlier.value)) AS r
    FROM varying later JOIN varying earlier USING (patient_id)
    WHERE earlier.feature_no < later.feature_no
    GROUP BY later.feature, earlier.feature
)
SELECT *, CASE
    WHEN variance IS NULL OR variance < 0.01 THEN 'low_variance'
    WHEN max_abs_r > 0.9 THEN 'high_correlation'
    ELSE 'keep' END AS decision
FROM variances
LEFT JOIN (SELECT feature, max(r) AS max_abs_r FROM pairs WHERE isfinite(r) GROUP BY ALL) USING (feature)
