WITH $request_checks
SELECT * FROM errors
