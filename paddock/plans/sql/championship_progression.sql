WITH entered AS (
  SELECT g.year, r.race_id, g.date, r.driver_id, sum(r.points) AS points
  FROM clean_results r JOIN current_races g ON r.race_id = g.race_id
  WHERE r.race_id IS NOT NULL AND r.driver_id IS NOT NULL AND r.constructor_id IS NOT NULL
  GROUP BY g.year, r.race_id, g.date, r.driver_id),
numbered AS (
  SELECT year, race_id, date, row_number() OVER (PARTITION BY year ORDER BY date NULLS FIRST, race_id) AS k
  FROM (SELECT DISTINCT year, race_id, date FROM entered) t),
cum AS (
  SELECT e.year, e.driver_id, e.race_id, e.date, e.points, n.k,
         sum(e.points) OVER (PARTITION BY e.year, e.driver_id ORDER BY n.k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
  FROM entered e JOIN numbered n ON e.year = n.year AND e.race_id = n.race_id),
latest AS (
  SELECT a.year, a.driver_id, a.race_id, a.date, a.points, a.cumulative_points, a.k, b.driver_id AS other,
         b.cumulative_points AS other_points,
         row_number() OVER (PARTITION BY a.year, a.driver_id, a.k, b.driver_id ORDER BY b.k DESC) AS pick
  FROM cum a JOIN cum b ON a.year = b.year AND b.k <= a.k)
SELECT year, driver_id, race_id, date AS race_date, points, cumulative_points,
       CAST(1 + count(*) FILTER (WHERE other_points > cumulative_points) AS INTEGER) AS rank_after
FROM latest WHERE pick = 1
GROUP BY year, driver_id, race_id, date, points, cumulative_points
