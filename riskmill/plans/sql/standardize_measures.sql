WITH scales AS (
    SELECT measure, avg(value) AS center, if(min(value) = max(value), 1, stddev_pop(value)) AS spread
    FROM ($cohort_measures) GROUP BY measure
),
scaled AS (
    SELECT screening_id, measure, (value - center) / spread AS value
    FROM ($distinct_screenings) UNPIVOT INCLUDE NULLS (value FOR measure IN ($measures))
    JOIN scales USING (measure)
)
SELECT * FROM scaled PIVOT (any_value(value) FOR measure IN ($measures))
