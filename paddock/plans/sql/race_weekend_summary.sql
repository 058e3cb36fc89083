WITH led AS (
  SELECT raceId, driverId, count(*) AS n FROM (SELECT DISTINCT raceId, driverId, lap FROM lap_times WHERE position = 1 AND driverId IS NOT NULL)
  GROUP BY ALL),
ids AS (SELECT race_id FROM clean_results UNION SELECT raceId FROM qualifying UNION SELECT raceId FROM lap_times),
fastest AS (SELECT raceId, min(millisecond) AS ms FROM lap_times GROUP BY raceId)
SELECT race_id,
       coalesce((SELECT list_sort(list(DISTINCT driverId) FILTER (driverId IS NOT NULL)) FROM qualifying q WHERE q.raceId = race_id AND q.position = 1), []) AS pole_drivers,
       coalesce((SELECT list_sort(list(DISTINCT driver_id) FILTER (driver_id IS NOT NULL)) FROM clean_results c WHERE c.race_id = ids.race_id AND c.position = 1), []) AS winners,
       f.ms AS fastest_lap_ms,
       coalesce((SELECT list_sort(list(DISTINCT driverId) FILTER (driverId IS NOT NULL)) FROM lap_times l JOIN fastest m ON l.raceId = m.raceId AND l.millisecond = m.ms WHERE l.raceId = race_id), []) AS fastest_lap_drivers,
       (SELECT max(n) FROM led WHERE led.raceId = race_id) AS most_laps_led,
       coalesce((SELECT list_sort(list(driverId)) FROM led WHERE led.raceId = race_id AND n = (SELECT max(n) FROM led o WHERE o.raceId = led.raceId)), []) AS most_laps_led_drivers,
       (SELECT count(*) FROM clean_results c WHERE c.race_id = ids.race_id AND position_text = 'R') AS retirements
FROM ids LEFT JOIN fastest f ON f.raceId = ids.race_id WHERE race_id IS NOT NULL
