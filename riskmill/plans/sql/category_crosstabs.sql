WITH labelled AS (SELECT * FROM ($cohort) WHERE ten_year_chd IN (0, 1)),
cells AS (
    SELECT column_name, text_value, ten_year_chd
    FROM labelled UNPIVOT (text_value FOR column_name IN (sex, is_smoking))
    UNION ALL BY NAME
    SELECT column_name, number_value, ten_year_chd
    FROM labelled UNPIVOT (number_value FOR column_name IN (
        education, cigs_per_day, bp_meds, prevalent_stroke, prevalent_hyp, diabetes
    ))
)
SELECT column_name, text_value, number_value,
    count(*) FILTER (ten_year_chd = 0) AS negatives,
    count(*) FILTER (ten_year_chd = 1) AS positives,
    negatives / count(*) AS negative_share,
    positives / count(*) AS positive_share,
    100 * negatives / (SELECT count(*) FROM labelled) AS negative_pct,
    100 * positives / (SELECT count(*) FROM labelled) AS positive_pct
FROM cells
GROUP BY column_name, text_value, number_value
