WITH teams AS (
  SELECT race_year, team, total_points, wins,
         rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS ranking
  FROM (SELECT race_year, team, sum(points) AS total_points,
               CAST(sum(CASE WHEN position = 1 THEN 1 ELSE 0 END) AS BIGINT) AS wins
        FROM race_results_default GROUP BY race_year, team) t),
drivers_ranked AS (
  SELECT race_year, driver_id, driver_name, total_points, wins,
         rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS ranking
  FROM (SELECT race_year, driver_id, driver_name, driver_nationality, sum(points) AS total_points,
               CAST(sum(CASE WHEN position = 1 THEN 1 ELSE 0 END) AS BIGINT) AS wins
        FROM race_results_default GROUP BY race_year, driver_id, driver_name, driver_nationality) t)
SELECT race_year, 'driver' AS kind, driver_id, driver_name AS name, total_points, wins FROM drivers_ranked WHERE ranking = 1
UNION ALL
SELECT race_year, 'team', CAST(NULL AS BIGINT), team, total_points, wins FROM teams WHERE ranking = 1
