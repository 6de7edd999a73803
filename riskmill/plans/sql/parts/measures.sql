age, cigs_per_day, tot_chol, sys_bp, dia_bp, bmi, heart_rate, glucose
