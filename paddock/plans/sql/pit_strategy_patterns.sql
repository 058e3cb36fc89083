WITH last_lap AS (SELECT race_id, driver_id, max(lap) AS max_lap, max(max(lap)) OVER (PARTITION BY race_id) AS race_laps FROM laps GROUP BY race_id, driver_id),
     starts AS (SELECT race_id, driver_id, 1 AS start_lap, max_lap, race_laps FROM last_lap
                UNION
                SELECT m.race_id, m.driver_id, p.lap + 1, m.max_lap, m.race_laps
                FROM last_lap m JOIN stops p ON m.race_id = p.race_id AND m.driver_id = p.driver_id WHERE p.lap < m.max_lap),
     stints AS (SELECT race_id, driver_id, row_number() OVER w AS stint, race_laps, coalesce(lead(start_lap) OVER w - 1, max_lap) - start_lap + 1 AS laps
                FROM starts WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY start_lap)),
     entries AS (SELECT race_id, driver_id, list(CAST(floor(laps * 10 / race_laps + 0.5) AS INTEGER) ORDER BY stint) AS strategy FROM stints
                 WHERE race_id IN (SELECT race_id FROM stops)
                   AND (race_id, driver_id) IN (SELECT (race_id, driver_id) FROM clean_results WHERE position IS NOT NULL)
                 GROUP BY race_id, driver_id),
     found AS (SELECT DISTINCT race_id, driver_id, strategy[a.i:b.i] AS pattern
               FROM entries, range(1, 200) a(i), range(1, 200) b(i) WHERE a.i <= b.i AND b.i <= len(strategy)),
     counted AS (SELECT pattern, count(*) AS entries, count(*) / (SELECT count(*) FROM entries) AS share FROM found GROUP BY pattern),
     gained AS (SELECT f.pattern, avg(r.grid - r.position) AS avg_gained FROM found f JOIN clean_results r USING (race_id, driver_id)
                WHERE r.position IS NOT NULL AND r.grid > 0 GROUP BY f.pattern)
SELECT pattern, entries, share, avg_gained FROM counted LEFT JOIN gained USING (pattern) WHERE share >= 0.01
