-- One row per data line: whether it is `readable`, its file's column `names` and its `cells`.
WITH split AS (
    SELECT file_id, line_no,
        regexp_replace(if(line_no = 1, ltrim(line_text, chr(65279)), line_text), '\r\z', '') AS line,
        [
            if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM csv_lines
)
SELECT data.file_id, data.line_no, header.fields AS names,
    [if(field IN ('', 'NA', 'NaN'), NULL, field) FOR field IN data.fields] AS cells,
    len(data.fields) <= len(names) AND len(string_split(data.line, '"')) % 2 = 1 AS readable
FROM split data LEFT JOIN split header ON header.file_id = data.file_id AND header.line_no = 1
WHERE data.line_no > 1 AND data.line <> ''
