SELECT l.race_id, l.driver_id, count(DISTINCT l.lap) AS laps, min(l.millisecond) AS best_ms,
       count(l.millisecond) FILTER (WHERE clean) AS clean_laps,
       avg(l.millisecond) FILTER (WHERE clean) AS mean_ms,
       median(l.millisecond) FILTER (WHERE clean) AS median_ms
FROM (SELECT l.*, l.millisecond IS NOT NULL AND l.lap > 1 AND NOT EXISTS (
        SELECT 1 FROM stops s WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id
          AND (s.lap = l.lap OR s.lap + 1 = l.lap)) AS clean
      FROM laps l) l
GROUP BY l.race_id, l.driver_id
