SELECT model_name, threshold_pct, tp, fp, fn, precision, recall, f2, precision >= 0.2 AS eligible,
    row_number() OVER (
        PARTITION BY model_name ORDER BY if(eligible, f2, NULL) DESC NULLS LAST, threshold_pct
    ) = 1 AS chosen
FROM ($rates_by_threshold)
WHERE split_name = 'val' AND threshold_pct >= 10
