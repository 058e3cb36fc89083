SELECT t.circuit_id, t.race_id, t.year, t.driver_id, t.lap, t.millisecond
FROM (SELECT g.circuit_id, l.race_id, g.year, l.driver_id, l.lap, l.millisecond,
             min(l.millisecond) OVER (PARTITION BY g.circuit_id) AS best
      FROM laps l JOIN current_races g ON l.race_id = g.race_id
      WHERE l.millisecond IS NOT NULL AND g.circuit_id IS NOT NULL) t
WHERE t.millisecond = t.best
