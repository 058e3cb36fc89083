SELECT s.race_id, s.driver_id, s.stop, s.lap, b.position AS position_before, a.position AS position_after,
       a.position - b.position AS places_lost
FROM (SELECT DISTINCT race_id, driver_id, stop, lap FROM stops) s
JOIN laps b ON b.race_id = s.race_id AND b.driver_id = s.driver_id AND b.lap = s.lap - 1
JOIN laps a ON a.race_id = s.race_id AND a.driver_id = s.driver_id AND a.lap = s.lap + 1
