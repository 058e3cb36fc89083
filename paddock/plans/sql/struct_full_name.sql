SELECT driverId, name.forename || ' ' || name.surname AS name FROM drivers WHERE file_date = DATE '2021-03-21'
