WITH learned_from AS ($cohort)
SELECT screening_id, $filled_inputs,
    len(list_intersect(map_keys(fills), [
        if(education IS NULL, 'education', ''), if(cigs_per_day IS NULL, 'cigs_per_day', ''),
        if(bp_meds IS NULL, 'bp_meds', ''), if(tot_chol IS NULL, 'tot_chol', ''),
        if(bmi IS NULL, 'bmi', ''), if(heart_rate IS NULL, 'heart_rate', ''),
        if(glucose IS NULL, 'glucose', '')
    ]))::INT AS filled_count
FROM ($distinct_screenings), ($learned_fills)
