SELECT model_name, split_name, patient_id, ten_year_chd AS y, score
FROM model_scores
WHERE ten_year_chd IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1
