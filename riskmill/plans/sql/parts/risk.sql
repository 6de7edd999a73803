round(probability, 4) AS chd_probability,
(probability >= cutoff)::INT AS chd_prediction,
['Low Risk', 'High Risk'][chd_prediction + 1] AS risk_label
