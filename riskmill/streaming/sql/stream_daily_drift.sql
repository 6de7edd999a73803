SELECT measured_day, input_name, $drift
FROM ($watched_values)
WHERE measured_day IS NOT NULL
GROUP BY measured_day, input_name
