SELECT g.raceId AS race_id, g.year, g.circuitId AS circuit_id, NULLIF(c.location, '\N') AS location
FROM races g JOIN circuits c ON g.circuitId = c.circuitId
WHERE g.file_date = DATE '2021-03-21' AND c.file_date = DATE '2021-03-21'
