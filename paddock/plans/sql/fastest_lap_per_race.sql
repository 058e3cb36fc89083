SELECT l.race_id, l.driver_id, l.lap, l.millisecond
FROM laps l JOIN (SELECT race_id, min(millisecond) AS best FROM laps GROUP BY race_id) b
  ON l.race_id = b.race_id AND l.millisecond = b.best
