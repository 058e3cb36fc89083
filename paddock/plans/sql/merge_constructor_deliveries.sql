SELECT * FROM current_constructors
