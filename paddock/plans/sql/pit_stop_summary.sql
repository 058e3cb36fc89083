SELECT race_id, driver_id, count(DISTINCT stop) AS stops, sum(milliseconds) AS total_ms,
       min(milliseconds) AS fastest_ms, max(milliseconds) AS slowest_ms, min(lap) AS first_lap, max(lap) AS last_lap
FROM stops GROUP BY race_id, driver_id
