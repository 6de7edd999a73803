WITH fences AS (
    SELECT measure, $quartiles, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM ($cohort_measures) GROUP BY measure
),
clipped AS (
    SELECT screening_id, measure,
        CASE WHEN value < low THEN low WHEN value > high THEN high ELSE value END AS value
    FROM ($distinct_screenings) UNPIVOT INCLUDE NULLS (value FOR measure IN ($measures))
    JOIN fences USING (measure)
)
SELECT * FROM clipped PIVOT (any_value(value) FOR measure IN ($measures))
