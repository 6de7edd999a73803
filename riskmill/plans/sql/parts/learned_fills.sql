-- One row with a map of the medians and modes in `learned_from`.
SELECT map_from_entries(list((name, fill))) AS fills
FROM (
    SELECT name, median(value) AS fill
    FROM learned_from UNPIVOT (value FOR name IN (cigs_per_day, tot_chol, bmi, heart_rate, glucose))
    GROUP BY name
    UNION ALL
    SELECT name, value
    FROM learned_from UNPIVOT (value FOR name IN (education, bp_meds))
    GROUP BY name, value
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value) = 1
)
