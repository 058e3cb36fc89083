SELECT race_year, constructor_id, team, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS ranking
FROM (SELECT race_year, constructor_id, min(team) AS team, sum(points) AS total_points,
             CAST(sum(CASE WHEN position = 1 THEN 1 ELSE 0 END) AS BIGINT) AS wins
      FROM race_results_default GROUP BY race_year, constructor_id) t
