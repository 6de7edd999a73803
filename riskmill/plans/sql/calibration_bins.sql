SELECT model_name, len([edge FOR edge IN range(1, 10) IF edge / 10 < score])::INT AS bin_no,
    count(*) AS patient_count, avg(score) AS mean_score, avg(y) AS event_rate
FROM ($usable_scores)
WHERE split_name = 'test'
GROUP BY ALL
