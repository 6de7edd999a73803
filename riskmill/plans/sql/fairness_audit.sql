WITH judged AS (
    SELECT chd_prediction AS flag, y,
        CASE WHEN lower(trim(sex, ' ')) IN ('m', 'male', '1') THEN 'M'
            WHEN lower(trim(sex, ' ')) IN ('f', 'female', '0') THEN 'F' ELSE 'unknown' END AS sex,
        if(education IN (1, 2, 3, 4), try_cast(education AS INT)::TEXT, 'unknown') AS education
    FROM ($screening_risks)
    JOIN (SELECT screening_id, sex, education FROM ($distinct_screenings)) USING (screening_id)
    LEFT JOIN ($latest_outcomes) USING (screening_id)
),
rates AS (
    SELECT attribute, group_name, count(*) AS screening_count, avg(flag) AS selection_rate,
        count(*) FILTER (flag = 1 AND y = 1) AS tp, count(*) FILTER (flag = 1 AND y = 0) AS fp,
        count(*) FILTER (flag = 0 AND y = 1) AS fn, count(*) FILTER (flag = 0 AND y = 0) AS tn,
        tp / nullif(tp + fn, 0) AS true_positive_rate,
        fp / nullif(fp + tn, 0) AS false_positive_rate
    FROM judged UNPIVOT (group_name FOR attribute IN (sex, education))
    GROUP BY attribute, group_name
)
SELECT * FROM rates LEFT JOIN (
    SELECT attribute, max(selection_rate) - min(selection_rate) AS parity_difference,
        greatest(max(true_positive_rate) - min(true_positive_rate),
            max(false_positive_rate) - min(false_positive_rate)) AS odds_difference
    FROM rates WHERE group_name != 'unknown' GROUP BY attribute
) USING (attribute)
