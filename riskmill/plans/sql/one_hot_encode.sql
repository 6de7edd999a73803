SELECT screening_id,
    array_to_string([if(sex = category, '1', '0') FOR category IN sexes[2:]], '') AS sex_code,
    array_to_string([if(is_smoking = category, '1', '0') FOR category IN habits[2:]], '') AS is_smoking_code
FROM ($distinct_screenings), (
    SELECT list_sort(list_distinct(list(sex))) AS sexes, list_sort(list_distinct(list(is_smoking))) AS habits
    FROM patients
)
