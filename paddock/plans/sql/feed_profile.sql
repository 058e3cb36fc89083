SELECT 'circuits' AS table_name, 'circuitId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE circuitId IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT circuitId) AS distinct_count FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'circuitRef' AS column_name, count(*) AS rows, count(*) FILTER (WHERE circuitRef IS NULL) AS null_count, CAST(count(*) FILTER (WHERE circuitRef = '\N') AS BIGINT) AS marker_count, count(DISTINCT circuitRef) AS distinct_count FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE name IS NULL) AS null_count, CAST(count(*) FILTER (WHERE name = '\N') AS BIGINT) AS marker_count, count(DISTINCT name) AS distinct_count FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'location' AS column_name, count(*) AS rows, count(*) FILTER (WHERE location IS NULL) AS null_count, CAST(count(*) FILTER (WHERE location = '\N') AS BIGINT) AS marker_count, count(DISTINCT location) AS distinct_count FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'country' AS column_name, count(*) AS rows, count(*) FILTER (WHERE country IS NULL) AS null_count, CAST(count(*) FILTER (WHERE country = '\N') AS BIGINT) AS marker_count, count(DISTINCT country) AS distinct_count FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'lat' AS column_name, count(*) AS rows, count(*) FILTER (WHERE lat IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT lat) AS distinct_count FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'lng' AS column_name, count(*) AS rows, count(*) FILTER (WHERE lng IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT lng) AS distinct_count FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'alt' AS column_name, count(*) AS rows, count(*) FILTER (WHERE alt IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT alt) AS distinct_count FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'url' AS column_name, count(*) AS rows, count(*) FILTER (WHERE url IS NULL) AS null_count, CAST(count(*) FILTER (WHERE url = '\N') AS BIGINT) AS marker_count, count(DISTINCT url) AS distinct_count FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'file_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE file_date IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT file_date) AS distinct_count FROM circuits
UNION ALL
SELECT 'races' AS table_name, 'raceId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE raceId IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT raceId) AS distinct_count FROM races
UNION ALL
SELECT 'races' AS table_name, 'year' AS column_name, count(*) AS rows, count(*) FILTER (WHERE year IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT year) AS distinct_count FROM races
UNION ALL
SELECT 'races' AS table_name, 'round' AS column_name, count(*) AS rows, count(*) FILTER (WHERE round IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT round) AS distinct_count FROM races
UNION ALL
SELECT 'races' AS table_name, 'circuitId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE circuitId IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT circuitId) AS distinct_count FROM races
UNION ALL
SELECT 'races' AS table_name, 'name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE name IS NULL) AS null_count, CAST(count(*) FILTER (WHERE name = '\N') AS BIGINT) AS marker_count, count(DISTINCT name) AS distinct_count FROM races
UNION ALL
SELECT 'races' AS table_name, 'date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE date IS NULL) AS null_count, CAST(count(*) FILTER (WHERE date = '\N') AS BIGINT) AS marker_count, count(DISTINCT date) AS distinct_count FROM races
UNION ALL
SELECT 'races' AS table_name, 'time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE time IS NULL) AS null_count, CAST(count(*) FILTER (WHERE time = '\N') AS BIGINT) AS marker_count, count(DISTINCT time) AS distinct_count FROM races
UNION ALL
SELECT 'races' AS table_name, 'url' AS column_name, count(*) AS rows, count(*) FILTER (WHERE url IS NULL) AS null_count, CAST(count(*) FILTER (WHERE url = '\N') AS BIGINT) AS marker_count, count(DISTINCT url) AS distinct_count FROM races
UNION ALL
SELECT 'races' AS table_name, 'file_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE file_date IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT file_date) AS distinct_count FROM races
UNION ALL
SELECT 'constructors' AS table_name, 'constructorId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE constructorId IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT constructorId) AS distinct_count FROM constructors
UNION ALL
SELECT 'constructors' AS table_name, 'constructorRef' AS column_name, count(*) AS rows, count(*) FILTER (WHERE constructorRef IS NULL) AS null_count, CAST(count(*) FILTER (WHERE constructorRef = '\N') AS BIGINT) AS marker_count, count(DISTINCT constructorRef) AS distinct_count FROM constructors
UNION ALL
SELECT 'constructors' AS table_name, 'name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE name IS NULL) AS null_count, CAST(count(*) FILTER (WHERE name = '\N') AS BIGINT) AS marker_count, count(DISTINCT name) AS distinct_count FROM constructors
UNION ALL
SELECT 'constructors' AS table_name, 'nationality' AS column_name, count(*) AS rows, count(*) FILTER (WHERE nationality IS NULL) AS null_count, CAST(count(*) FILTER (WHERE nationality = '\N') AS BIGINT) AS marker_count, count(DISTINCT nationality) AS distinct_count FROM constructors
UNION ALL
SELECT 'constructors' AS table_name, 'url' AS column_name, count(*) AS rows, count(*) FILTER (WHERE url IS NULL) AS null_count, CAST(count(*) FILTER (WHERE url = '\N') AS BIGINT) AS marker_count, count(DISTINCT url) AS distinct_count FROM constructors
UNION ALL
SELECT 'constructors' AS table_name, 'file_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE file_date IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT file_date) AS distinct_count FROM constructors
UNION ALL
SELECT 'drivers' AS table_name, 'code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE code IS NULL) AS null_count, CAST(count(*) FILTER (WHERE code = '\N') AS BIGINT) AS marker_count, count(DISTINCT code) AS distinct_count FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'dob' AS column_name, count(*) AS rows, count(*) FILTER (WHERE dob IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT dob) AS distinct_count FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'driverId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE driverId IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT driverId) AS distinct_count FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'driverRef' AS column_name, count(*) AS rows, count(*) FILTER (WHERE driverRef IS NULL) AS null_count, CAST(count(*) FILTER (WHERE driverRef = '\N') AS BIGINT) AS marker_count, count(DISTINCT driverRef) AS distinct_count FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE name IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT name) AS distinct_count FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'nationality' AS column_name, count(*) AS rows, count(*) FILTER (WHERE nationality IS NULL) AS null_count, CAST(count(*) FILTER (WHERE nationality = '\N') AS BIGINT) AS marker_count, count(DISTINCT nationality) AS distinct_count FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'number' AS column_name, count(*) AS rows, count(*) FILTER (WHERE number IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT number) AS distinct_count FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'url' AS column_name, count(*) AS rows, count(*) FILTER (WHERE url IS NULL) AS null_count, CAST(count(*) FILTER (WHERE url = '\N') AS BIGINT) AS marker_count, count(DISTINCT url) AS distinct_count FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'file_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE file_date IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT file_date) AS distinct_count FROM drivers
UNION ALL
SELECT 'results' AS table_name, 'constructorId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE constructorId IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT constructorId) AS distinct_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'driverId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE driverId IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT driverId) AS distinct_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'fastestLap' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fastestLap IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT fastestLap) AS distinct_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'fastestLapSpeed' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fastestLapSpeed IS NULL) AS null_count, CAST(count(*) FILTER (WHERE fastestLapSpeed = '\N') AS BIGINT) AS marker_count, count(DISTINCT fastestLapSpeed) AS distinct_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'fastestLapTime' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fastestLapTime IS NULL) AS null_count, CAST(count(*) FILTER (WHERE fastestLapTime = '\N') AS BIGINT) AS marker_count, count(DISTINCT fastestLapTime) AS distinct_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'grid' AS column_name, count(*) AS rows, count(*) FILTER (WHERE grid IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT grid) AS distinct_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'laps' AS column_name, count(*) AS rows, count(*) FILTER (WHERE laps IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT laps) AS distinct_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'milliseconds' AS column_name, count(*) AS rows, count(*) FILTER (WHERE milliseconds IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT milliseconds) AS distinct_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'number' AS column_name, count(*) AS rows, count(*) FILTER (WHERE number IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT number) AS distinct_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'points' AS column_name, count(*) AS rows, count(*) FILTER (WHERE points IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT points) AS distinct_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'position' AS column_name, count(*) AS rows, count(*) FILTER (WHERE position IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT position) AS distinct_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'positionOrder' AS column_name, count(*) AS rows, count(*) FILTER (WHERE positionOrder IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT positionOrder) AS distinct_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'positionText' AS column_name, count(*) AS rows, count(*) FILTER (WHERE positionText IS NULL) AS null_count, CAST(count(*) FILTER (WHERE positionText = '\N') AS BIGINT) AS marker_count, count(DISTINCT positionText) AS distinct_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'raceId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE raceId IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT raceId) AS distinct_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'rank' AS column_name, count(*) AS rows, count(*) FILTER (WHERE rank IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT rank) AS distinct_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'resultId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE resultId IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT resultId) AS distinct_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'statusId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE statusId IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT statusId) AS distinct_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE time IS NULL) AS null_count, CAST(count(*) FILTER (WHERE time = '\N') AS BIGINT) AS marker_count, count(DISTINCT time) AS distinct_count FROM results
UNION ALL
SELECT 'pit_stops' AS table_name, 'driverId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE driverId IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT driverId) AS distinct_count FROM pit_stops
UNION ALL
SELECT 'pit_stops' AS table_name, 'duration' AS column_name, count(*) AS rows, count(*) FILTER (WHERE duration IS NULL) AS null_count, CAST(count(*) FILTER (WHERE duration = '\N') AS BIGINT) AS marker_count, count(DISTINCT duration) AS distinct_count FROM pit_stops
UNION ALL
SELECT 'pit_stops' AS table_name, 'lap' AS column_name, count(*) AS rows, count(*) FILTER (WHERE lap IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT lap) AS distinct_count FROM pit_stops
UNION ALL
SELECT 'pit_stops' AS table_name, 'milliseconds' AS column_name, count(*) AS rows, count(*) FILTER (WHERE milliseconds IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT milliseconds) AS distinct_count FROM pit_stops
UNION ALL
SELECT 'pit_stops' AS table_name, 'raceId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE raceId IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT raceId) AS distinct_count FROM pit_stops
UNION ALL
SELECT 'pit_stops' AS table_name, 'stop' AS column_name, count(*) AS rows, count(*) FILTER (WHERE stop IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT stop) AS distinct_count FROM pit_stops
UNION ALL
SELECT 'pit_stops' AS table_name, 'time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE time IS NULL) AS null_count, CAST(count(*) FILTER (WHERE time = '\N') AS BIGINT) AS marker_count, count(DISTINCT time) AS distinct_count FROM pit_stops
UNION ALL
SELECT 'lap_times' AS table_name, 'raceId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE raceId IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT raceId) AS distinct_count FROM lap_times
UNION ALL
SELECT 'lap_times' AS table_name, 'driverId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE driverId IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT driverId) AS distinct_count FROM lap_times
UNION ALL
SELECT 'lap_times' AS table_name, 'lap' AS column_name, count(*) AS rows, count(*) FILTER (WHERE lap IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT lap) AS distinct_count FROM lap_times
UNION ALL
SELECT 'lap_times' AS table_name, 'position' AS column_name, count(*) AS rows, count(*) FILTER (WHERE position IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT position) AS distinct_count FROM lap_times
UNION ALL
SELECT 'lap_times' AS table_name, 'time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE time IS NULL) AS null_count, CAST(count(*) FILTER (WHERE time = '\N') AS BIGINT) AS marker_count, count(DISTINCT time) AS distinct_count FROM lap_times
UNION ALL
SELECT 'lap_times' AS table_name, 'millisecond' AS column_name, count(*) AS rows, count(*) FILTER (WHERE millisecond IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT millisecond) AS distinct_count FROM lap_times
UNION ALL
SELECT 'qualifying' AS table_name, 'qualifyId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE qualifyId IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT qualifyId) AS distinct_count FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'raceId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE raceId IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT raceId) AS distinct_count FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'driverId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE driverId IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT driverId) AS distinct_count FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'constructorId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE constructorId IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT constructorId) AS distinct_count FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'position' AS column_name, count(*) AS rows, count(*) FILTER (WHERE position IS NULL) AS null_count, CAST(0 AS BIGINT) AS marker_count, count(DISTINCT position) AS distinct_count FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'q1' AS column_name, count(*) AS rows, count(*) FILTER (WHERE q1 IS NULL) AS null_count, CAST(count(*) FILTER (WHERE q1 = '\N') AS BIGINT) AS marker_count, count(DISTINCT q1) AS distinct_count FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'q2' AS column_name, count(*) AS rows, count(*) FILTER (WHERE q2 IS NULL) AS null_count, CAST(count(*) FILTER (WHERE q2 = '\N') AS BIGINT) AS marker_count, count(DISTINCT q2) AS distinct_count FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'q3' AS column_name, count(*) AS rows, count(*) FILTER (WHERE q3 IS NULL) AS null_count, CAST(count(*) FILTER (WHERE q3 = '\N') AS BIGINT) AS marker_count, count(DISTINCT q3) AS distinct_count FROM qualifying
