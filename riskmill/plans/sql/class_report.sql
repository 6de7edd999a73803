WITH classes AS (
    SELECT model_name, report_line,
        count(*) FILTER (y = sought AND (score >= 0.5)::INT = sought) AS hits,
        if(hits = 0, 0, hits / count(*) FILTER ((score >= 0.5)::INT = sought)) AS precision,
        if(hits = 0, 0, hits / count(*) FILTER (y = sought)) AS recall,
        if(hits = 0, 0, 2 * precision * recall / (precision + recall)) AS f1,
        count(*) FILTER (y = sought) AS support
    FROM ($usable_scores), (VALUES (0, 'No CHD'), (1, 'CHD')) lines(sought, report_line)
    WHERE split_name = 'test'
    GROUP BY model_name, report_line
)
SELECT * EXCLUDE (hits) FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY model_name
