SELECT r.result_id, q.qualify_id, r.race_id, r.driver_id, q.position AS qualifying_position, r.grid,
       r.grid = 0 AS pit_lane, CASE WHEN r.grid <> 0 THEN r.grid - q.position END AS places
FROM clean_results r JOIN quali q ON r.race_id = q.race_id AND r.driver_id = q.driver_id
WHERE r.grid <> q.position
