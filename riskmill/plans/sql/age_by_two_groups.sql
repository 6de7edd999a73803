SELECT flag_name, flag_value, sex, count(*) AS patient_count, avg(value) AS mean,
    stddev_samp(value) AS std, min(value) AS min_value, $quartiles, max(value) AS max_value
FROM (SELECT *, age::DOUBLE AS value FROM patients)
    UNPIVOT (flag_value FOR flag_name IN (ten_year_chd, prevalent_stroke))
WHERE flag_value IN (0, 1) AND age IS NOT NULL AND sex IS NOT NULL
GROUP BY ALL
