SELECT clinic_id, date_trunc('month', measured_day)::DATE AS month_start, input_name AS measure, $drift
FROM ($watched_values)
WHERE measured_day IS NOT NULL AND input_name IN (SELECT measure FROM ($cohort_measures))
GROUP BY clinic_id, month_start, input_name
