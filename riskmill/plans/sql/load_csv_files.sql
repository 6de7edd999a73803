WITH lines AS ($csv_cells),
texts AS (
    SELECT file_id, line_no, readable, name, cells[list_position(names, name)] AS text
    FROM lines, (SELECT field_name AS name FROM field_rules UNION ALL SELECT 'ten_year_chd')
),
records AS (
    SELECT file_id, line_no,
        bool_and(readable AND (name IN ('sex', 'is_smoking') OR text IS NULL OR $is_decimal)) AS ok,
        if(ok, map_from_entries(list((name, text))), NULL) AS record
    FROM texts GROUP BY file_id, line_no
)
SELECT file_id, line_no, if(ok, 'ok', 'bad') AS status,
    record['age']::DOUBLE AS age,
    record['education']::DOUBLE AS education,
    record['sex'] AS sex,
    record['is_smoking'] AS is_smoking,
    record['cigs_per_day']::DOUBLE AS cigs_per_day,
    record['bp_meds']::DOUBLE AS bp_meds,
    record['prevalent_stroke']::DOUBLE AS prevalent_stroke,
    record['prevalent_hyp']::DOUBLE AS prevalent_hyp,
    record['diabetes']::DOUBLE AS diabetes,
    record['tot_chol']::DOUBLE AS tot_chol,
    record['sys_bp']::DOUBLE AS sys_bp,
    record['dia_bp']::DOUBLE AS dia_bp,
    record['bmi']::DOUBLE AS bmi,
    record['heart_rate']::DOUBLE AS heart_rate,
    record['glucose']::DOUBLE AS glucose,
    record['ten_year_chd']::DOUBLE AS ten_year_chd
FROM records
