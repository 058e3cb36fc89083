WITH entries AS (
  SELECT g.year, r.race_id, r.constructor_id, r.driver_id, min(r.position_order) AS fin
  FROM clean_results r JOIN current_races g ON r.race_id = g.race_id
  WHERE r.race_id IS NOT NULL AND r.driver_id IS NOT NULL AND r.constructor_id IS NOT NULL
  GROUP BY g.year, r.race_id, r.constructor_id, r.driver_id),
grid AS (SELECT race_id, driver_id, min(position) AS qp FROM quali GROUP BY race_id, driver_id),
x AS (SELECT e.*, q.qp FROM entries e LEFT JOIN grid q ON e.race_id = q.race_id AND e.driver_id = q.driver_id)
SELECT a.year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS races,
       count(*) FILTER (WHERE a.fin < b.fin) AS a_ahead, count(*) FILTER (WHERE b.fin < a.fin) AS b_ahead,
       count(*) FILTER (WHERE a.qp < b.qp) AS quali_a_ahead, count(*) FILTER (WHERE b.qp < a.qp) AS quali_b_ahead
FROM x a JOIN x b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
GROUP BY a.year, a.constructor_id, a.driver_id, b.driver_id
