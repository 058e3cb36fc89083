SELECT constructorId AS constructor_id, name AS team FROM constructors WHERE file_date = DATE '2021-03-21'
