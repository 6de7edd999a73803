WITH limits AS (SELECT measure, $quartiles FROM ($cohort_measures) GROUP BY measure)
SELECT measure, q3 - q1 AS iqr, q1 - 1.5 * iqr AS lower_limit, q3 + 1.5 * iqr AS upper_limit,
    count(*) FILTER (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers,
    100 * outliers / count(*) AS outlier_pct,
    row_number() OVER (ORDER BY outliers DESC, measure)::INT AS outlier_rank
FROM ($cohort_measures) JOIN limits USING (measure)
GROUP BY measure, q1, q3
