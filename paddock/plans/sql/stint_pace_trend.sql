WITH last_lap AS (SELECT race_id, driver_id, max(lap) AS max_lap FROM laps GROUP BY race_id, driver_id),
     starts AS (SELECT race_id, driver_id, 1 AS start_lap, max_lap FROM last_lap
                UNION
                SELECT m.race_id, m.driver_id, p.lap + 1, m.max_lap
                FROM last_lap m JOIN stops p ON m.race_id = p.race_id AND m.driver_id = p.driver_id WHERE p.lap < m.max_lap),
     stints AS (SELECT race_id, driver_id, row_number() OVER w AS stint, start_lap, coalesce(lead(start_lap) OVER w - 1, max_lap) AS end_lap
                FROM starts WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY start_lap)),
     clean AS (SELECT l.race_id, l.driver_id, s.stint, l.lap, l.millisecond AS ms
               FROM laps l JOIN stints s ON l.race_id = s.race_id AND l.driver_id = s.driver_id AND l.lap BETWEEN s.start_lap AND s.end_lap
               WHERE l.millisecond IS NOT NULL AND l.lap > 1
                 AND NOT EXISTS (SELECT 1 FROM stops p WHERE p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap IN (l.lap, l.lap - 1))),
     kept AS (SELECT * FROM clean QUALIFY ms <= 1.1::DOUBLE * median(ms) OVER (PARTITION BY race_id, driver_id, stint))
SELECT race_id, driver_id, CAST(stint AS INTEGER) AS stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       avg(ms) + regr_slope(ms, lap) * (min(lap) - avg(lap)) AS first_ms, avg(ms) + regr_slope(ms, lap) * (max(lap) - avg(lap)) AS last_ms,
       regr_slope(ms, lap) AS ms_per_lap
FROM kept GROUP BY race_id, driver_id, stint HAVING count(*) >= 3
