WITH race_ids AS (SELECT DISTINCT raceId AS id FROM races WHERE raceId IS NOT NULL),
     circuit_ids AS (SELECT DISTINCT circuitId AS id FROM circuits WHERE circuitId IS NOT NULL),
     driver_ids AS (SELECT DISTINCT driverId AS id FROM drivers WHERE driverId IS NOT NULL),
     team_ids AS (SELECT DISTINCT constructorId AS id FROM constructors WHERE constructorId IS NOT NULL)
SELECT 'races' AS child_table, 'circuitId' AS child_column, 'circuits' AS parent_table, count(*) AS rows,
       count(*) FILTER (WHERE circuitId IS NULL) AS null_rows,
       count(*) FILTER (WHERE circuitId IS NOT NULL AND circuitId NOT IN (SELECT id FROM circuit_ids)) AS orphan_rows,
       count(DISTINCT circuitId) FILTER (WHERE circuitId NOT IN (SELECT id FROM circuit_ids)) AS orphan_keys FROM races
UNION ALL
SELECT 'results', 'raceId', 'races', count(*), count(*) FILTER (WHERE raceId IS NULL),
       count(*) FILTER (WHERE raceId IS NOT NULL AND raceId NOT IN (SELECT id FROM race_ids)),
       count(DISTINCT raceId) FILTER (WHERE raceId NOT IN (SELECT id FROM race_ids)) FROM results
UNION ALL
SELECT 'pit_stops', 'raceId', 'races', count(*), count(*) FILTER (WHERE raceId IS NULL),
       count(*) FILTER (WHERE raceId IS NOT NULL AND raceId NOT IN (SELECT id FROM race_ids)),
       count(DISTINCT raceId) FILTER (WHERE raceId NOT IN (SELECT id FROM race_ids)) FROM pit_stops
UNION ALL
SELECT 'lap_times', 'raceId', 'races', count(*), count(*) FILTER (WHERE raceId IS NULL),
       count(*) FILTER (WHERE raceId IS NOT NULL AND raceId NOT IN (SELECT id FROM race_ids)),
       count(DISTINCT raceId) FILTER (WHERE raceId NOT IN (SELECT id FROM race_ids)) FROM lap_times
UNION ALL
SELECT 'qualifying', 'raceId', 'races', count(*), count(*) FILTER (WHERE raceId IS NULL),
       count(*) FILTER (WHERE raceId IS NOT NULL AND raceId NOT IN (SELECT id FROM race_ids)),
       count(DISTINCT raceId) FILTER (WHERE raceId NOT IN (SELECT id FROM race_ids)) FROM qualifying
UNION ALL
SELECT 'results', 'driverId', 'drivers', count(*), count(*) FILTER (WHERE driverId IS NULL),
       count(*) FILTER (WHERE driverId IS NOT NULL AND driverId NOT IN (SELECT id FROM driver_ids)),
       count(DISTINCT driverId) FILTER (WHERE driverId NOT IN (SELECT id FROM driver_ids)) FROM results
UNION ALL
SELECT 'pit_stops', 'driverId', 'drivers', count(*), count(*) FILTER (WHERE driverId IS NULL),
       count(*) FILTER (WHERE driverId IS NOT NULL AND driverId NOT IN (SELECT id FROM driver_ids)),
       count(DISTINCT driverId) FILTER (WHERE driverId NOT IN (SELECT id FROM driver_ids)) FROM pit_stops
UNION ALL
SELECT 'lap_times', 'driverId', 'drivers', count(*), count(*) FILTER (WHERE driverId IS NULL),
       count(*) FILTER (WHERE driverId IS NOT NULL AND driverId NOT IN (SELECT id FROM driver_ids)),
       count(DISTINCT driverId) FILTER (WHERE driverId NOT IN (SELECT id FROM driver_ids)) FROM lap_times
UNION ALL
SELECT 'qualifying', 'driverId', 'drivers', count(*), count(*) FILTER (WHERE driverId IS NULL),
       count(*) FILTER (WHERE driverId IS NOT NULL AND driverId NOT IN (SELECT id FROM driver_ids)),
       count(DISTINCT driverId) FILTER (WHERE driverId NOT IN (SELECT id FROM driver_ids)) FROM qualifying
UNION ALL
SELECT 'results', 'constructorId', 'constructors', count(*), count(*) FILTER (WHERE constructorId IS NULL),
       count(*) FILTER (WHERE constructorId IS NOT NULL AND constructorId NOT IN (SELECT id FROM team_ids)),
       count(DISTINCT constructorId) FILTER (WHERE constructorId NOT IN (SELECT id FROM team_ids)) FROM results
UNION ALL
SELECT 'qualifying', 'constructorId', 'constructors', count(*), count(*) FILTER (WHERE constructorId IS NULL),
       count(*) FILTER (WHERE constructorId IS NOT NULL AND constructorId NOT IN (SELECT id FROM team_ids)),
       count(DISTINCT constructorId) FILTER (WHERE constructorId NOT IN (SELECT id FROM team_ids)) FROM qualifying
