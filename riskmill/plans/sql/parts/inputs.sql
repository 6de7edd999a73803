age, education, sex, is_smoking, cigs_per_day, bp_meds, prevalent_stroke, prevalent_hyp, diabetes,
tot_chol, sys_bp, dia_bp, bmi, heart_rate, glucose
