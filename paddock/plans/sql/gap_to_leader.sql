SELECT race_id, driver_id, lap, elapsed_ms, leader_ms, elapsed_ms - leader_ms AS gap_ms
FROM (SELECT *, min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS leader_ms
      FROM (SELECT race_id, driver_id, lap,
                   CASE WHEN count(millisecond) FILTER (WHERE lap >= 1) OVER w = lap THEN sum(millisecond) FILTER (WHERE lap >= 1) OVER w END AS elapsed_ms
            FROM laps WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) e) t
