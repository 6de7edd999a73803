-- Defines `requests`, the `fields` of their records and all their `errors`.
requests AS (
    SELECT DISTINCT request_id, clinic_id, endpoint, if(json_valid(body), body, NULL)::JSON AS document,
        CASE
            WHEN endpoint NOT IN ('/predict', '/predict/batch') THEN 'bad_endpoint'
            WHEN document IS NULL THEN 'bad_json'
            WHEN json_type(document) <> if(endpoint = '/predict', 'OBJECT', 'ARRAY') THEN 'bad_shape'
        END AS error
    FROM api_requests
),
elements AS (
    SELECT request_id, (generate_subscripts(items, 1) - 1)::INT AS record_index, unnest(items) AS item
    FROM (
        SELECT request_id, if(endpoint = '/predict', [document], json_extract(document, '$$[*]')) AS items
        FROM requests WHERE error IS NULL
    )
),
fields AS (
    SELECT request_id, record_index, field_name, default_value,
        json_type(item, field_name) AS kind,
        json_extract_string(item, field_name) AS text,
        CASE WHEN kind = 'BOOLEAN' THEN (text = 'true')::DOUBLE WHEN $is_decimal THEN text::DOUBLE END AS value,
        CASE
            WHEN kind IS NULL THEN if(default_value IS NULL, 'absent', NULL)
            WHEN value IS NULL THEN 'bad_type'
            WHEN is_whole AND value <> floor(value) THEN 'not_whole'
            WHEN value NOT BETWEEN min_value AND max_value THEN 'out_of_range'
        END AS error
    FROM elements, field_rules
    WHERE json_type(item) = 'OBJECT'
),
errors AS (
    SELECT request_id, -1 AS record_index, '' AS field_name, error FROM requests WHERE error IS NOT NULL
    UNION ALL
    SELECT request_id, record_index, '', 'bad_shape'
    FROM elements WHERE json_type(item) IS DISTINCT FROM 'OBJECT'
    UNION ALL
    SELECT request_id, record_index, field_name, error FROM fields WHERE error IS NOT NULL
)
