WITH test AS (SELECT * FROM ($usable_scores) WHERE split_name = 'test'),
points AS (
    SELECT model_name, dense_rank() OVER descending AS point_no, score AS threshold,
        (sum(y) OVER descending)::BIGINT AS tp, (sum(1 - y) OVER descending)::BIGINT AS fp
    FROM test
    WINDOW descending AS (PARTITION BY model_name ORDER BY score DESC)
    UNION
    SELECT model_name, 0, NULL, 0, 0 FROM test
)
SELECT *, tp / nullif(max(tp) OVER model, 0) AS tpr, fp / nullif(max(fp) OVER model, 0) AS fpr
FROM points
WINDOW model AS (PARTITION BY model_name)
