SELECT g.year, r.constructor_id, count(*) AS entries,
       count(*) FILTER (WHERE r.status_id = 1 OR r.status_id BETWEEN 11 AND 19) AS finished,
       1 - (count(*) FILTER (WHERE r.status_id = 1 OR r.status_id BETWEEN 11 AND 19)) / count(*) AS dnf_rate
FROM clean_results r JOIN current_races g ON r.race_id = g.race_id
WHERE r.constructor_id IS NOT NULL GROUP BY g.year, r.constructor_id
