SELECT column_name, sum(n)::BIGINT AS value_count, count(*) AS distinct_count,
    first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count
FROM (
    SELECT column_name, value, count(*) AS n
    FROM patients UNPIVOT (value FOR column_name IN (sex, is_smoking))
    GROUP BY ALL
)
GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min_value, $quartiles, max(value) AS max_value
FROM ($cohort) UNPIVOT INCLUDE NULLS (value FOR column_name IN ($numeric_inputs, ten_year_chd))
GROUP BY column_name
