SELECT race_id, max(lap) AS laps,
       CAST(coalesce(sum(gained) FILTER (WHERE gained > 0), 0) AS BIGINT) AS places_gained,
       count(*) FILTER (WHERE gained > 0) AS gaining_moves,
       count(DISTINCT lap) FILTER (WHERE lap > 1 AND position = 1 AND (prev_position IS NULL OR prev_position <> 1)) AS lead_changes
FROM (SELECT l.race_id, l.lap, l.position, p.position AS prev_position, p.position - l.position AS gained
      FROM laps l LEFT JOIN laps p ON p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap = l.lap - 1) c
GROUP BY race_id
