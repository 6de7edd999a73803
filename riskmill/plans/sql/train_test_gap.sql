WITH measured AS (
    SELECT model_name, split_name, metric, value
    FROM (
        SELECT *, if(tp + fn > 0 AND tn + fp > 0, (recall + specificity) / 2, NULL) AS roc_auc
        FROM ($rates_by_threshold) WHERE threshold_pct = 50
    ) UNPIVOT INCLUDE NULLS (value FOR metric IN (accuracy, "precision", recall, roc_auc))
)
SELECT model_name, metric, train.value AS train_value, test.value AS test_value, train.value - test.value AS gap
FROM measured train JOIN measured test USING (model_name, metric)
WHERE train.split_name = 'train' AND test.split_name = 'test'
