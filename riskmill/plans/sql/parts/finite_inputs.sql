-- All columns, with NaN and infinite inputs as null.
* REPLACE (
    if(isfinite(education), education, NULL) AS education,
    if(isfinite(cigs_per_day), cigs_per_day, NULL) AS cigs_per_day,
    if(isfinite(bp_meds), bp_meds, NULL) AS bp_meds,
    if(isfinite(tot_chol), tot_chol, NULL) AS tot_chol,
    if(isfinite(sys_bp), sys_bp, NULL) AS sys_bp,
    if(isfinite(dia_bp), dia_bp, NULL) AS dia_bp,
    if(isfinite(bmi), bmi, NULL) AS bmi,
    if(isfinite(heart_rate), heart_rate, NULL) AS heart_rate,
    if(isfinite(glucose), glucose, NULL) AS glucose
)
