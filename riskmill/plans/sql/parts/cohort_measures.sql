SELECT ten_year_chd, measure, value
FROM ($cohort) UNPIVOT INCLUDE NULLS (value FOR measure IN ($measures))
