SELECT * FROM ($request_risks)
UNION ALL BY NAME
SELECT DISTINCT request_id, -1 AS record_index, 'rejected' AS status FROM ($request_errors)
