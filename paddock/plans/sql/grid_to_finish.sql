SELECT g.year, r.driver_id, count(*) AS starts, sum(r.grid - r.position) AS total_gained,
       sum(r.grid - r.position) / count(*) AS avg_gained, max(r.grid - r.position) AS best_gained
FROM clean_results r JOIN current_races g ON r.race_id = g.race_id
WHERE r.grid > 0 AND r.position IS NOT NULL
GROUP BY g.year, r.driver_id
