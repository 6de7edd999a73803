-- Defines the training patients as `learned_from` and their filled features as `derived`.
learned_from AS (SELECT * FROM ($cohort) WHERE ten_year_chd IN (0, 1) AND $is_complete),
learned AS ($learned_fills),
derived AS (SELECT patient_id, $features FROM (SELECT * REPLACE ($filled_inputs) FROM learned_from, learned))
