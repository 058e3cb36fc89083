SELECT race_id, 'unknown_circuit' AS issue, CAST(circuit_id AS VARCHAR) AS value FROM current_races
WHERE circuit_id IS NULL OR circuit_id NOT IN (SELECT circuitId FROM circuits WHERE circuitId IS NOT NULL)
UNION ALL
SELECT race_id, 'bad_date', date FROM current_races
WHERE date IS NULL OR NOT regexp_matches(date, '^\d{4}-\d{2}-\d{2}$') OR try_strptime(date, '%Y-%m-%d') IS NULL
UNION ALL
SELECT race_id, 'year_mismatch', date FROM current_races
WHERE regexp_matches(date, '^\d{4}-\d{2}-\d{2}$') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
  AND year(try_strptime(date, '%Y-%m-%d')) <> year
UNION ALL
SELECT race_id, 'bad_time', time FROM current_races
WHERE time IS NOT NULL AND NOT regexp_matches(time, '^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$')
