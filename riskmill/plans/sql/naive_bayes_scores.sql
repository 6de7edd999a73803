WITH $training_features,
examined AS (
    SELECT screening_id, $features
    FROM (SELECT * REPLACE ($filled_inputs) FROM ($distinct_screenings), learned WHERE $is_complete)
),
prepared AS (
    SELECT patient_id, screening_id, feature,
        (least(greatest(value, lower_fence), upper_fence) - center) / spread AS z
    FROM (SELECT * FROM derived UNION ALL BY NAME SELECT * FROM examined)
        UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (patient_id, screening_id))))
    JOIN ($fit_preparation) USING (feature)
    WHERE kept
),
taught AS (SELECT feature, z, ten_year_chd AS y FROM prepared JOIN learned_from USING (patient_id)),
classes AS (
    SELECT feature, y, avg(z) AS mean,
        var_pop(z) + 1e-9 * (SELECT max(v) FROM (SELECT var_pop(z) AS v FROM taught GROUP BY feature)) AS variance
    FROM taught GROUP BY feature, y
)
SELECT screening_id, 1 / (1 + exp(least(700,
    sum((2 * y - 1) * (ln(variance) + (z - mean) ^ 2 / variance) / 2)
    + (SELECT ln(sum(1 - ten_year_chd) / sum(ten_year_chd)) FROM learned_from)
))) AS probability
FROM prepared JOIN classes USING (feature)
WHERE screening_id IS NOT NULL
GROUP BY screening_id
