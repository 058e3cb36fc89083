SELECT c.circuit_id, c.name, coalesce(u.races, 0) AS races, coalesce(u.seasons, 0) AS seasons, u.first_year, u.last_year
FROM current_circuits c LEFT JOIN (
  SELECT circuit_id, count(*) AS races, count(DISTINCT year) AS seasons, min(year) AS first_year, max(year) AS last_year
  FROM current_races WHERE circuit_id IS NOT NULL GROUP BY circuit_id) u ON c.circuit_id = u.circuit_id
