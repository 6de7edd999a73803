-- Histograms of `samples`, which has a `series`, a `value` and the number of `bins`.
WITH ranges AS (
    SELECT series, bins, count(*) AS n, avg(value) AS mean,
        min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
        max(value) + if(min(value) = max(value), 0.5, 0) AS hi
    FROM samples GROUP BY series, bins
),
counts AS (
    SELECT series, least(floor((value - lo) * bins / (hi - lo)), bins - 1) AS bin_no, count(*) AS size
    FROM samples JOIN ranges USING (series, bins) GROUP BY ALL
)
SELECT series, bin_no::INT AS bin_no, lo + bin_no * ((hi - lo) / bins) AS bin_start,
    (hi - lo) / bins AS bin_width, coalesce(size, 0) AS patient_count,
    patient_count / bin_width / n AS density, mean
FROM (SELECT *, unnest(range(bins)) AS bin_no FROM ranges) LEFT JOIN counts USING (series, bin_no)
