WITH derived AS ($derive_features)
SELECT * FROM ($feature_decisions)
