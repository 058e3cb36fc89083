WITH entered AS (
  SELECT g.year, r.race_id, g.date, r.constructor_id, sum(r.points) AS points,
         count(*) FILTER (WHERE r.position = 1) AS wins
  FROM clean_results r JOIN current_races g ON r.race_id = g.race_id
  WHERE r.constructor_id IS NOT NULL
  GROUP BY g.year, r.race_id, g.date, r.constructor_id),
numbered AS (
  SELECT year, race_id, row_number() OVER (PARTITION BY year ORDER BY date NULLS LAST, race_id) AS k
  FROM (SELECT DISTINCT year, race_id, date FROM entered) t),
cum AS (
  SELECT e.*, n.k, sum(e.points) OVER w AS cumulative_points, CAST(sum(e.wins) OVER w AS BIGINT) AS cumulative_wins
  FROM entered e JOIN numbered n ON e.year = n.year AND e.race_id = n.race_id
  WINDOW w AS (PARTITION BY e.year, e.constructor_id ORDER BY n.k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
latest AS (
  SELECT a.*, b.cumulative_points AS other_points, b.cumulative_wins AS other_wins,
         row_number() OVER (PARTITION BY a.year, a.constructor_id, a.k, b.constructor_id ORDER BY b.k DESC) AS pick
  FROM cum a JOIN cum b ON a.year = b.year AND b.k <= a.k)
SELECT year, constructor_id, race_id, date AS race_date, points, cumulative_points, cumulative_wins,
       CAST(1 + count(*) FILTER (WHERE other_points > cumulative_points
            OR (other_points = cumulative_points AND other_wins > cumulative_wins)) AS INTEGER) AS rank_after
FROM latest WHERE pick = 1
GROUP BY year, constructor_id, race_id, date, points, cumulative_points, cumulative_wins
