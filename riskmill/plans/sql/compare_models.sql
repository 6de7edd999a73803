WITH tuned AS (SELECT model_name, threshold_pct AS tuned_pct FROM ($threshold_scan) WHERE chosen)
SELECT model_name, threshold_pct / 100 AS threshold, n AS test_rows, accuracy, precision, recall, f1, roc_auc,
    row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model_name)::INT AS model_rank
FROM ($rates_by_threshold)
JOIN ($roc_auc) USING (model_name, split_name)
LEFT JOIN tuned USING (model_name)
WHERE split_name = 'test' AND threshold_pct = coalesce(tuned_pct, 10)
