SELECT model_name, tp, fp, fn, tn,
    100 * tp / n AS tp_pct, 100 * fp / n AS fp_pct, 100 * fn / n AS fn_pct, 100 * tn / n AS tn_pct,
    accuracy, recall AS sensitivity, specificity, precision AS ppv, npv, f1
FROM ($rates_by_threshold)
WHERE split_name = 'test' AND threshold_pct = 50
