SELECT constructor_id, sum(points) AS points, count(*) AS results, count(*) FILTER (WHERE position = 1) AS wins
FROM clean_results WHERE constructor_id IS NOT NULL GROUP BY constructor_id
