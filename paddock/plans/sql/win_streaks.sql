WITH entries AS (
  SELECT r.driver_id, r.race_id, r.result_id, g.date, r.position = 1 AS won,
         row_number() OVER (PARTITION BY r.driver_id ORDER BY g.date NULLS FIRST, r.race_id, r.result_id) AS k
  FROM clean_results r JOIN current_races g ON r.race_id = g.race_id WHERE r.driver_id IS NOT NULL),
wins AS (SELECT *, k - row_number() OVER (PARTITION BY driver_id ORDER BY k) AS island FROM entries WHERE won),
runs AS (SELECT driver_id, island, count(*) AS len, min(k) AS first_k, arg_min(race_id, k) AS start_race_id,
                arg_max(race_id, k) AS end_race_id FROM wins GROUP BY driver_id, island)
SELECT driver_id, len AS longest_streak, start_race_id, end_race_id
FROM (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY len DESC, first_k) AS pick FROM runs) t
WHERE pick = 1
