SELECT year, constructor_id, points, season_points,
       CASE WHEN season_points <> 0 THEN points / season_points END AS share
FROM (SELECT year, constructor_id, points, sum(points) OVER (PARTITION BY year) AS season_points
      FROM (SELECT g.year, r.constructor_id, sum(r.points) AS points
            FROM clean_results r JOIN current_races g ON r.race_id = g.race_id
            WHERE r.constructor_id IS NOT NULL GROUP BY g.year, r.constructor_id) a) b
