age::DOUBLE AS age,
education,
ln(1 + if(cigs_per_day < 0, 0, cigs_per_day)) AS cigs_per_day,
bp_meds,
prevalent_stroke::DOUBLE AS prevalent_stroke,
prevalent_hyp::DOUBLE AS prevalent_hyp,
diabetes::DOUBLE AS diabetes,
ln(1 + if(tot_chol < 0, 0, tot_chol)) AS tot_chol,
ln(1 + if(bmi < 0, 0, bmi)) AS bmi,
ln(1 + if(heart_rate < 0, 0, heart_rate)) AS heart_rate,
ln(1 + if(glucose < 0, 0, glucose)) AS glucose,
if(lower(trim(sex, ' ')) IN ('m', 'male', '1'), 1e0, 0) AS sex_m,
if(lower(trim(is_smoking, ' ')) IN ('yes', '1'), 1e0, 0) AS is_smoking_yes,
ln(1 + if(sys_bp < dia_bp, 0, sys_bp - dia_bp)) AS pulse_pressure,
if(age > 40 AND age <= 50, 1e0, 0) AS age_40_50,
if(age > 50 AND age <= 60, 1e0, 0) AS age_50_60,
if(age > 60 AND age <= 100, 1e0, 0) AS age_60plus,
if(bmi >= 30, 1e0, 0) AS is_obese,
if(bmi >= 25 AND bmi < 30, 1e0, 0) AS is_overweight,
if(is_smoking_yes = 1, cigs_per_day, 0) AS smoking_intensity
