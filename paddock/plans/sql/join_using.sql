SELECT r.driverId AS driver_id, r.resultId AS result_id, r.points, d.name.forename || ' ' || d.name.surname AS driver_name
FROM results r JOIN drivers d ON r.driverId = d.driverId WHERE d.file_date = DATE '2021-03-21'
