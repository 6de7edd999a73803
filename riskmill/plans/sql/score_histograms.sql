WITH samples AS (
    SELECT model_name AS series, score AS value, 20 AS bins
    FROM ($usable_scores) WHERE split_name = 'test'
)
SELECT series AS model_name, * EXCLUDE (series, mean) FROM ($histograms)
