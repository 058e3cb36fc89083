SELECT g.year, regexp_replace(d.nationality, '^\s+|\s+$', '', 'g') AS nationality, count(DISTINCT r.driver_id) AS drivers,
       sum(r.points) AS points, count(*) FILTER (WHERE r.position = 1) AS wins
FROM clean_results r JOIN current_races g ON r.race_id = g.race_id JOIN current_drivers d ON r.driver_id = d.driver_id
GROUP BY g.year, regexp_replace(d.nationality, '^\s+|\s+$', '', 'g')
