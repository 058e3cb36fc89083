SELECT race_id, lap, CAST(count(*) AS INTEGER) AS cars, list(driver_id ORDER BY position, driver_id) AS drivers
FROM (SELECT race_id, lap, driver_id, min(position) AS position FROM laps GROUP BY race_id, lap, driver_id) t
GROUP BY race_id, lap
