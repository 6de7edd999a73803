SELECT screening_id, ten_year_chd AS y
FROM outcomes
WHERE ten_year_chd IN (0, 1)
QUALIFY row_number() OVER (
    PARTITION BY screening_id ORDER BY reported_at DESC NULLS LAST, report_id DESC
) = 1
