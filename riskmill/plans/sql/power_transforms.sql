SELECT patient_id, sys_bp - dia_bp AS pulse_pressure,
    ln(if(pulse_pressure > -1, pulse_pressure + 1, NULL)) AS log_value,
    1 / nullif(pulse_pressure + 1, 0) AS reciprocal_value,
    sqrt(if(pulse_pressure >= 0, pulse_pressure, NULL)) AS square_root_value,
    pow(if(pulse_pressure >= 0, pulse_pressure, NULL), 1 / 1.2) AS power_value
FROM ($cohort)
