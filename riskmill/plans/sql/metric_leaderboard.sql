SELECT metric, model_name, metric_value,
    row_number() OVER best_first::INT AS model_rank,
    row_number() OVER best_first <= 3 AS in_top_three
FROM ($compare_models)
    UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (accuracy, "precision", recall, f1, roc_auc))
WINDOW best_first AS (PARTITION BY metric ORDER BY metric_value DESC NULLS LAST, model_name)
