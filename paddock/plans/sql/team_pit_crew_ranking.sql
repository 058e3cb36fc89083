WITH timed AS (
  SELECT g.year, r.constructor_id, s.milliseconds
  FROM stops s
  JOIN (SELECT DISTINCT race_id, driver_id, constructor_id FROM clean_results) r
    ON s.race_id = r.race_id AND s.driver_id = r.driver_id
  JOIN current_races g ON s.race_id = g.race_id
  WHERE s.milliseconds IS NOT NULL)
SELECT year, constructor_id, count(*) AS stops, median(milliseconds) AS median_ms, min(milliseconds) AS fastest_ms,
       CAST(rank() OVER (PARTITION BY year ORDER BY median(milliseconds)) AS INTEGER) AS ranking
FROM timed GROUP BY year, constructor_id
