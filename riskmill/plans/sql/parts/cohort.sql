SELECT $finite_inputs FROM patients
