SELECT l.race_id, l.driver_id, l.lap, l.millisecond, m.med AS driver_median_ms, l.millisecond / m.med AS ratio
FROM laps l JOIN (SELECT race_id, driver_id, median(millisecond) AS med FROM laps
                  WHERE millisecond IS NOT NULL GROUP BY race_id, driver_id) m
  ON l.race_id = m.race_id AND l.driver_id = m.driver_id
WHERE l.millisecond > 1.5 * m.med
