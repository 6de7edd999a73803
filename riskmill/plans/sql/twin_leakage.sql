WITH members AS (
    SELECT model_name, split_name, patient_id, record_no
    FROM model_scores
    JOIN (SELECT patient_id, dense_rank() OVER (ORDER BY $inputs) AS record_no FROM ($cohort))
        USING (patient_id)
)
SELECT model_name, held.split_name, held.patient_id, count(*) AS train_twins,
    min(twin.patient_id) AS first_twin_id
FROM members held JOIN members twin USING (model_name, record_no)
WHERE held.split_name IN ('val', 'test') AND twin.split_name = 'train' AND twin.patient_id <> held.patient_id
GROUP BY ALL
