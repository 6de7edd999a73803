count(value) AS new_count,
avg(value) AS new_mean,
abs(new_mean - any_value(ref_mean)) / nullif(any_value(ref_std), 0) AS shift,
coalesce(shift > 0.2, false) AS drifted
