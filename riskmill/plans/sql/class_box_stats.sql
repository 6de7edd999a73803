WITH samples AS (SELECT * FROM ($cohort_measures) WHERE ten_year_chd IN (0, 1) AND value IS NOT NULL),
boxes AS (
    SELECT measure, ten_year_chd, $quartiles, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM samples GROUP BY measure, ten_year_chd
)
SELECT measure, ten_year_chd, count(*) AS value_count, q1, median, q3,
    least(min(value) FILTER (value >= low), q1) AS low_whisker,
    greatest(max(value) FILTER (value <= high), q3) AS high_whisker,
    count(*) FILTER (value < low) AS low_outliers,
    count(*) FILTER (value > high) AS high_outliers
FROM samples JOIN boxes USING (measure, ten_year_chd)
GROUP BY measure, ten_year_chd, q1, median, q3
