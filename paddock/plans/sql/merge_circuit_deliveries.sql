SELECT * FROM current_circuits
