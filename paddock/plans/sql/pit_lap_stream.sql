SELECT DISTINCT s.race_id, s.driver_id, s.stop, s.lap, s.milliseconds AS stop_ms, l.millisecond AS lap_ms, l.position
FROM stops s JOIN laps l ON l.race_id = s.race_id AND l.driver_id = s.driver_id AND l.lap = s.lap
