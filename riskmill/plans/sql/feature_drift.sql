SELECT input_name, ref_mean, ref_std, $drift
FROM ($watched_values)
GROUP BY input_name, ref_mean, ref_std
