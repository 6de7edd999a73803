WITH samples AS (
    SELECT struct_pack(measure, ten_year_chd) AS series, value, 30 AS bins
    FROM ($cohort_measures) WHERE ten_year_chd IN (0, 1) AND value IS NOT NULL
)
SELECT series.measure, series.ten_year_chd, * EXCLUDE (series, mean), mean AS class_mean
FROM ($histograms)
