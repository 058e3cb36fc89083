SELECT l.race_id, l.driver_id, l.lap, l.position, p.position AS prev_position, p.position - l.position AS gained
FROM laps l LEFT JOIN laps p ON p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap = l.lap - 1
