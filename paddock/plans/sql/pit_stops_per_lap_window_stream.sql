SELECT race_id, window_start, count(*) AS stops, count(DISTINCT driver_id) AS drivers, sum(milliseconds) AS total_ms
FROM (SELECT DISTINCT raceId AS race_id, driverId AS driver_id, stop, lap, milliseconds,
             10 * floor((lap - 1) / 10) + 1 AS window_start FROM pit_stops) s
GROUP BY race_id, window_start
