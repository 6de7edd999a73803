SELECT model_name, threshold_pct, tp, fp,
    tp / n - fp / n * odds AS net_benefit,
    (tp + fn) / n - (fp + tn) / n * odds AS treat_all,
    0e0 AS treat_none
FROM (SELECT *, (threshold_pct / 100) / (1 - threshold_pct / 100) AS odds FROM ($rates_by_threshold))
WHERE split_name = 'test' AND threshold_pct < 50
