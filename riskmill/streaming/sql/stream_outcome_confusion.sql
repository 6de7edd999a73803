SELECT clinic_id, $cells,
    if(tp = 0, 0, tp / (tp + fn)) AS sensitivity,
    if(tn = 0, 0, tn / (tn + fp)) AS specificity
FROM (SELECT *, chd_prediction = 1 AS positive FROM ($screening_risks))
JOIN ($latest_outcomes) USING (screening_id)
GROUP BY clinic_id
