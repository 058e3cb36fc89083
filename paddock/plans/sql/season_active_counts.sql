SELECT g.year, g.races, g.circuits, coalesce(e.entries, 0) AS entries, coalesce(e.drivers, 0) AS drivers,
       coalesce(e.constructors, 0) AS constructors
FROM (SELECT year, count(*) AS races, count(DISTINCT circuit_id) AS circuits FROM current_races GROUP BY year) g
LEFT JOIN (SELECT c.year, count(*) AS entries, count(DISTINCT r.driver_id) AS drivers,
                  count(DISTINCT r.constructor_id) AS constructors
           FROM clean_results r JOIN current_races c ON r.race_id = c.race_id GROUP BY c.year) e ON g.year = e.year
