SELECT input_name, avg(value) AS ref_mean, stddev_samp(value) AS ref_std
FROM ($cohort) UNPIVOT INCLUDE NULLS (value FOR input_name IN ($numeric_inputs))
GROUP BY input_name
