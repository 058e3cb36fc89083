WITH last_lap AS (SELECT race_id, driver_id, max(lap) AS max_lap FROM laps GROUP BY race_id, driver_id),
     starts AS (SELECT race_id, driver_id, 1 AS start_lap, max_lap FROM last_lap
                UNION
                SELECT m.race_id, m.driver_id, p.lap + 1, m.max_lap
                FROM last_lap m JOIN (SELECT DISTINCT race_id, driver_id, lap FROM stops) p
                  ON m.race_id = p.race_id AND m.driver_id = p.driver_id WHERE p.lap < m.max_lap)
SELECT race_id, driver_id, CAST(row_number() OVER w AS INTEGER) AS stint, start_lap,
       coalesce(lead(start_lap) OVER w - 1, max_lap) AS end_lap,
       coalesce(lead(start_lap) OVER w - 1, max_lap) - start_lap + 1 AS laps
FROM starts WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY start_lap)
