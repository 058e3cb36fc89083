SELECT code, dob, driver_id, driver_ref, name, nationality, number, first_file_date, file_date FROM current_drivers
