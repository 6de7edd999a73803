WITH sizes AS (
    SELECT label, count(patient_id) AS size
    FROM (VALUES (0), (1)) classes(label) LEFT JOIN patients ON ten_year_chd = label
    GROUP BY label
),
shares AS (SELECT *, if(size = 0, 0, 100 * size / sum(size) OVER ()) AS share_pct FROM sizes)
SELECT label AS ten_year_chd, size AS patient_count, share_pct,
    ((SELECT count(*) FROM patients) - sum(size) OVER ())::BIGINT AS unlabelled,
    min(share_pct) OVER () >= 10 AS passed
FROM shares
