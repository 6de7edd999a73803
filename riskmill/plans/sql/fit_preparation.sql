WITH $training_features,
cells AS (
    SELECT * FROM derived UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (patient_id))))
),
fences AS (
    SELECT feature, $quartiles, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM cells
    WHERE feature NOT IN ('sex_m', 'is_smoking_yes', 'age_40_50', 'age_50_60', 'age_60plus')
    GROUP BY feature
),
clipped AS (
    SELECT feature, lower_fence, upper_fence, decision = 'keep' AS kept,
        least(greatest(value, lower_fence), upper_fence) AS value
    FROM cells JOIN ($feature_decisions) USING (feature) LEFT JOIN fences USING (feature)
)
SELECT feature, (SELECT fills FROM learned)[feature] AS fill_value, lower_fence, upper_fence, kept,
    if(kept, avg(value), NULL) AS center,
    if(kept, if(min(value) = max(value), 1, stddev_pop(value)), NULL) AS spread
FROM clipped GROUP BY feature, lower_fence, upper_fence, kept
