SELECT race_id, driver_id, max(lap) AS last_lap, arg_max(position, lap) AS position, count(DISTINCT lap) AS laps_seen
FROM laps GROUP BY race_id, driver_id
