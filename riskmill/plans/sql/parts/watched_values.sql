SELECT clinic_id, make_timestamp(epoch_us(measured_at))::DATE AS measured_day, value, baseline.*
FROM ($distinct_screenings) UNPIVOT INCLUDE NULLS (value FOR input_name IN ($numeric_inputs))
JOIN ($baseline) baseline USING (input_name)
