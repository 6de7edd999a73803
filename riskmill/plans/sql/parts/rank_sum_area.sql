-- The ROC area from the `midrank` of each score (Mann and Whitney).
(sum(y * midrank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS roc_auc
