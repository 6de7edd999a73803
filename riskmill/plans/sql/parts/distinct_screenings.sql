SELECT DISTINCT $finite_inputs FROM screenings
