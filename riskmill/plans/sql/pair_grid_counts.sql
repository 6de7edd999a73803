WITH binned AS (
    SELECT patient_id, ten_year_chd, measure,
        list_position(
            ['age', 'cigs_per_day', 'tot_chol', 'sys_bp', 'dia_bp', 'bmi', 'heart_rate', 'glucose'], measure
        ) AS place,
        min(value) OVER (PARTITION BY measure) AS lo,
        max(value) OVER (PARTITION BY measure) AS hi,
        if(lo = hi, 0, least(floor((value - lo) * 30 / (hi - lo)), 29))::INT AS bin
    FROM ($cohort) UNPIVOT (value FOR measure IN ($measures))
    WHERE ten_year_chd IN (0, 1)
)
SELECT x.measure AS measure_x, y.measure AS measure_y, x.ten_year_chd, x.bin AS bin_x, y.bin AS bin_y,
    count(*) AS patient_count
FROM binned x JOIN binned y ON x.patient_id = y.patient_id AND x.place < y.place
GROUP BY ALL
