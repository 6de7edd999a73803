SELECT variable, count(value) AS pair_rows,
    nullif(corr(ten_year_chd, value), 'nan'::DOUBLE) AS r,
    if(count(DISTINCT value) > 1, regr_slope(ten_year_chd, value), NULL) AS slope,
    if(count(DISTINCT value) > 1, regr_intercept(ten_year_chd, value), NULL) AS intercept
FROM (SELECT *, sys_bp - dia_bp AS pulse_pressure FROM ($cohort) WHERE ten_year_chd IN (0, 1))
    UNPIVOT INCLUDE NULLS (value FOR variable IN ($numeric_inputs, pulse_pressure))
GROUP BY variable
