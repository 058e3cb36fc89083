SELECT 'circuits' AS table_name, (SELECT count(*) FROM circuits) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM circuits)) AS distinct_rows,
       (SELECT count(*) FROM circuits) - (SELECT count(*) FROM (SELECT DISTINCT * FROM circuits)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT circuitId, file_date FROM (SELECT DISTINCT * FROM circuits)
                              GROUP BY circuitId, file_date HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'races', (SELECT count(*) FROM races), (SELECT count(*) FROM (SELECT DISTINCT * FROM races)),
       (SELECT count(*) FROM races) - (SELECT count(*) FROM (SELECT DISTINCT * FROM races)),
       (SELECT count(*) FROM (SELECT raceId, file_date FROM (SELECT DISTINCT * FROM races)
                              GROUP BY raceId, file_date HAVING count(*) >= 2))
UNION ALL
SELECT 'constructors', (SELECT count(*) FROM constructors), (SELECT count(*) FROM (SELECT DISTINCT * FROM constructors)),
       (SELECT count(*) FROM constructors) - (SELECT count(*) FROM (SELECT DISTINCT * FROM constructors)),
       (SELECT count(*) FROM (SELECT constructorId, file_date FROM (SELECT DISTINCT * FROM constructors)
                              GROUP BY constructorId, file_date HAVING count(*) >= 2))
UNION ALL
SELECT 'drivers', (SELECT count(*) FROM drivers), (SELECT count(*) FROM (SELECT DISTINCT * FROM drivers)),
       (SELECT count(*) FROM drivers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM drivers)),
       (SELECT count(*) FROM (SELECT driverId, file_date FROM (SELECT DISTINCT * FROM drivers)
                              GROUP BY driverId, file_date HAVING count(*) >= 2))
UNION ALL
SELECT 'results', (SELECT count(*) FROM results), (SELECT count(*) FROM (SELECT DISTINCT * FROM results)),
       (SELECT count(*) FROM results) - (SELECT count(*) FROM (SELECT DISTINCT * FROM results)),
       (SELECT count(*) FROM (SELECT resultId FROM (SELECT DISTINCT * FROM results)
                              GROUP BY resultId HAVING count(*) >= 2))
UNION ALL
SELECT 'pit_stops', (SELECT count(*) FROM pit_stops), (SELECT count(*) FROM (SELECT DISTINCT * FROM pit_stops)),
       (SELECT count(*) FROM pit_stops) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pit_stops)),
       (SELECT count(*) FROM (SELECT raceId, driverId, stop FROM (SELECT DISTINCT * FROM pit_stops)
                              GROUP BY raceId, driverId, stop HAVING count(*) >= 2))
UNION ALL
SELECT 'lap_times', (SELECT count(*) FROM lap_times), (SELECT count(*) FROM (SELECT DISTINCT * FROM lap_times)),
       (SELECT count(*) FROM lap_times) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lap_times)),
       (SELECT count(*) FROM (SELECT raceId, driverId, lap FROM (SELECT DISTINCT * FROM lap_times)
                              GROUP BY raceId, driverId, lap HAVING count(*) >= 2))
UNION ALL
SELECT 'qualifying', (SELECT count(*) FROM qualifying), (SELECT count(*) FROM (SELECT DISTINCT * FROM qualifying)),
       (SELECT count(*) FROM qualifying) - (SELECT count(*) FROM (SELECT DISTINCT * FROM qualifying)),
       (SELECT count(*) FROM (SELECT qualifyId FROM (SELECT DISTINCT * FROM qualifying)
                              GROUP BY qualifyId HAVING count(*) >= 2))
