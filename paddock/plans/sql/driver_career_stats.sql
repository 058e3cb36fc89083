WITH career AS (
  SELECT r.driver_id, count(*) AS starts, count(*) FILTER (WHERE r.position = 1) AS wins,
         count(*) FILTER (WHERE r.position BETWEEN 1 AND 3) AS podiums, sum(r.points) AS points,
         count(*) FILTER (WHERE r.position IS NULL) AS not_classified, min(g.year) AS first_year, max(g.year) AS last_year
  FROM clean_results r JOIN current_races g ON r.race_id = g.race_id
  WHERE r.driver_id IS NOT NULL GROUP BY r.driver_id),
poles AS (SELECT driver_id, count(DISTINCT race_id) AS poles FROM quali WHERE position = 1 GROUP BY driver_id)
SELECT c.driver_id, d.name, c.starts, c.wins, c.podiums, c.points, c.not_classified, coalesce(p.poles, 0) AS poles,
       c.first_year, c.last_year
FROM career c LEFT JOIN current_drivers d ON c.driver_id = d.driver_id LEFT JOIN poles p ON c.driver_id = p.driver_id
