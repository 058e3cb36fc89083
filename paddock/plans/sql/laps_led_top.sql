SELECT year, driver_id, laps_led, ranking FROM (
  SELECT year, driver_id, laps_led, CAST(rank() OVER (PARTITION BY year ORDER BY laps_led DESC) AS INTEGER) AS ranking
  FROM (SELECT g.year, l.driver_id, count(*) AS laps_led FROM laps l JOIN current_races g ON l.race_id = g.race_id
        WHERE l.position = 1 GROUP BY g.year, l.driver_id) a) b
WHERE ranking <= 10
