WITH scored AS (SELECT y.year, r.constructor_id, r.driver_id, r.points, r.position FROM clean_results r JOIN current_races y USING (race_id))
SELECT 'driver' AS level, CAST(year AS INTEGER) AS year, constructor_id, driver_id, sum(points) AS points, count(*) FILTER (WHERE position = 1) AS wins,
       count(*) AS entries, count(DISTINCT driver_id) AS drivers
FROM scored GROUP BY year, constructor_id, driver_id
UNION ALL SELECT 'team', year, constructor_id, NULL, sum(points), count(*) FILTER (WHERE position = 1), count(*), count(DISTINCT driver_id) FROM scored GROUP BY year, constructor_id
UNION ALL SELECT 'season', year, NULL, NULL, sum(points), count(*) FILTER (WHERE position = 1), count(*), count(DISTINCT driver_id) FROM scored GROUP BY year
UNION ALL SELECT 'all', NULL, NULL, NULL, sum(points), count(*) FILTER (WHERE position = 1), count(*), count(DISTINCT driver_id) FROM scored HAVING count(*) > 0
