SELECT clinic_id, count(*) AS screening_count, sum(y)::BIGINT AS event_count, avg(y) AS event_rate,
    avg(chd_probability) AS mean_probability, $rank_sum_area
FROM (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS midrank
    FROM ($screening_risks) JOIN ($latest_outcomes) USING (screening_id)
    WINDOW ascending AS (PARTITION BY clinic_id ORDER BY chd_probability)
)
GROUP BY clinic_id
