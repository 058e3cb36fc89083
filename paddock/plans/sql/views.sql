-- Curated views shared by the statements in this folder, written as CTEs
-- over the landed feed tables (circuits, races, constructors, drivers,
-- results, pit_stops, lap_times, qualifying). The marker '\N' is a
-- backslash followed by N.
clean_results AS (
  SELECT result_id, race_id, driver_id, constructor_id, number, grid, position, position_text,
         position_order, points, laps, time, milliseconds, fastest_lap, rank, fastest_lap_time,
         fastest_lap_speed, status_id
  FROM (
    SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
           constructorId AS constructor_id, number, grid, position,
           NULLIF(positionText, '\N') AS position_text, positionOrder AS position_order, points, laps,
           NULLIF(time, '\N') AS time, milliseconds, fastestLap AS fastest_lap, rank,
           NULLIF(fastestLapTime, '\N') AS fastest_lap_time, NULLIF(fastestLapSpeed, '\N') AS fastest_lap_speed,
           statusId AS status_id,
           row_number() OVER (PARTITION BY resultId ORDER BY line DESC) AS pick
    FROM (SELECT *, row_number() OVER () AS line FROM results) numbered
    WHERE resultId IS NOT NULL) t
  WHERE pick = 1),
current_races AS (
  SELECT race_id, year, round, circuit_id, name, date, time, first_file_date, file_date
  FROM (
    SELECT raceId AS race_id, year, round, circuitId AS circuit_id, NULLIF(name, '\N') AS name,
           NULLIF(date, '\N') AS date, NULLIF(time, '\N') AS time, file_date,
           min(file_date) OVER (PARTITION BY raceId) AS first_file_date,
           row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) AS pick
    FROM races WHERE raceId IS NOT NULL) t
  WHERE pick = 1),
current_drivers AS (
  SELECT driver_id, code, dob, driver_ref, name, nationality, number, first_file_date, file_date
  FROM (
    SELECT driverId AS driver_id, NULLIF(code, '\N') AS code, dob, NULLIF(driverRef, '\N') AS driver_ref,
           name.forename || ' ' || name.surname AS name, NULLIF(nationality, '\N') AS nationality, number,
           file_date, min(file_date) OVER (PARTITION BY driverId) AS first_file_date,
           row_number() OVER (PARTITION BY driverId ORDER BY file_date DESC) AS pick
    FROM drivers WHERE driverId IS NOT NULL) t
  WHERE pick = 1),
current_circuits AS (
  SELECT circuit_id, circuit_ref, name, location, country, latitude, longitude, altitude, first_file_date, file_date
  FROM (
    SELECT circuitId AS circuit_id, NULLIF(circuitRef, '\N') AS circuit_ref, NULLIF(name, '\N') AS name,
           NULLIF(location, '\N') AS location, NULLIF(country, '\N') AS country, lat AS latitude,
           lng AS longitude, alt AS altitude, file_date,
           min(file_date) OVER (PARTITION BY circuitId) AS first_file_date,
           row_number() OVER (PARTITION BY circuitId ORDER BY file_date DESC) AS pick
    FROM circuits WHERE circuitId IS NOT NULL) t
  WHERE pick = 1),
current_constructors AS (
  SELECT constructor_id, constructor_ref, name, nationality, first_file_date, file_date
  FROM (
    SELECT constructorId AS constructor_id, NULLIF(constructorRef, '\N') AS constructor_ref,
           NULLIF(name, '\N') AS name, NULLIF(nationality, '\N') AS nationality, file_date,
           min(file_date) OVER (PARTITION BY constructorId) AS first_file_date,
           row_number() OVER (PARTITION BY constructorId ORDER BY file_date DESC) AS pick
    FROM constructors WHERE constructorId IS NOT NULL) t
  WHERE pick = 1),
laps AS (
  SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap, position, time, millisecond FROM lap_times),
stops AS (
  SELECT DISTINCT raceId AS race_id, driverId AS driver_id, stop, lap, duration, milliseconds, time FROM pit_stops),
quali AS (
  SELECT DISTINCT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id, position, q1, q2, q3 FROM qualifying),
race_results_default AS (
  SELECT r.raceId AS race_id, r.constructorId AS constructor_id, r.driverId AS driver_id, r.points,
         r.position, d.name.forename || ' ' || d.name.surname AS driver_name,
         NULLIF(d.nationality, '\N') AS driver_nationality, NULLIF(k.name, '\N') AS team, g.year AS race_year
  FROM results r
  JOIN drivers d ON r.driverId = d.driverId AND d.file_date = DATE '2021-03-21'
  JOIN constructors k ON r.constructorId = k.constructorId AND k.file_date = DATE '2021-03-21'
  JOIN races g ON r.raceId = g.raceId AND g.file_date = DATE '2021-03-21'
  JOIN circuits c ON g.circuitId = c.circuitId AND c.file_date = DATE '2021-03-21')
