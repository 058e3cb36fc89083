WITH elapsed AS (SELECT race_id, driver_id, lap, sum(millisecond) OVER w AS ms
                 FROM laps WHERE lap >= 1
                 WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                 QUALIFY count(millisecond) OVER w = lap),
     stopped AS (SELECT DISTINCT race_id, driver_id, lap FROM stops),
     rivals AS (SELECT s.race_id, s.driver_id, s.lap, r.driver_id AS rival_id, o.ms - r.ms AS gap_before_ms
                FROM stopped s
                JOIN elapsed o ON o.race_id = s.race_id AND o.driver_id = s.driver_id AND o.lap = s.lap - 1
                JOIN elapsed r ON r.race_id = s.race_id AND r.lap = s.lap - 1 AND r.ms < o.ms
                QUALIFY row_number() OVER (PARTITION BY s.race_id, s.driver_id, s.lap ORDER BY r.ms DESC, r.driver_id) = 1),
     answered AS (SELECT v.*, (SELECT min(p.lap) FROM stopped p WHERE p.race_id = v.race_id AND p.driver_id = v.rival_id AND p.lap >= v.lap) AS rival_lap
                  FROM rivals v)
SELECT a.race_id, a.driver_id, a.lap, a.rival_id, a.rival_lap, a.gap_before_ms, o.ms - r.ms AS gap_after_ms, o.ms - r.ms < 0 AS worked
FROM answered a
LEFT JOIN elapsed o ON o.race_id = a.race_id AND o.driver_id = a.driver_id AND o.lap = a.rival_lap + 1
LEFT JOIN elapsed r ON r.race_id = a.race_id AND r.driver_id = a.rival_id AND r.lap = a.rival_lap + 1
WHERE a.rival_lap > a.lap AND a.rival_lap <= a.lap + 5
  AND NOT EXISTS (SELECT 1 FROM stopped p WHERE p.race_id = a.race_id AND p.driver_id = a.driver_id AND p.lap BETWEEN a.lap + 1 AND a.rival_lap + 1)
