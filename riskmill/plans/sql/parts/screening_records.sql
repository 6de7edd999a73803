SELECT *, screening_id AS row_key, []::TEXT[] AS zeroed FROM ($distinct_screenings)
