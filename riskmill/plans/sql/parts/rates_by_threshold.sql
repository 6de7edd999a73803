SELECT model_name, split_name, threshold_pct::INT AS threshold_pct, count(*) AS n, $cells,
    (tp + tn) / n AS accuracy,
    if(tp = 0, 0, tp / (tp + fp)) AS precision,
    if(tp = 0, 0, tp / (tp + fn)) AS recall,
    if(tn = 0, 0, tn / (tn + fp)) AS specificity,
    if(tn = 0, 0, tn / (tn + fn)) AS npv,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1,
    if(tp = 0, 0, 5 * tp / (5 * tp + 4 * fn + fp)) AS f2
FROM (
    SELECT *, score >= threshold_pct / 100 AS positive
    FROM ($usable_scores), range(1, 91) percents(threshold_pct)
)
GROUP BY model_name, split_name, threshold_pct
