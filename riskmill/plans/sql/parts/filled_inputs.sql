coalesce(education, fills['education']) AS education,
coalesce(cigs_per_day, fills['cigs_per_day']) AS cigs_per_day,
coalesce(bp_meds, fills['bp_meds']) AS bp_meds,
coalesce(tot_chol, fills['tot_chol']) AS tot_chol,
coalesce(bmi, fills['bmi']) AS bmi,
coalesce(heart_rate, fills['heart_rate']) AS heart_rate,
coalesce(glucose, fills['glucose']) AS glucose
