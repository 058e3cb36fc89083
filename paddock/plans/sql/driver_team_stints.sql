WITH entries AS (
  SELECT r.driver_id, r.constructor_id, r.race_id, g.date,
         row_number() OVER (PARTITION BY r.driver_id ORDER BY g.date NULLS FIRST, r.race_id, r.result_id) AS k,
         row_number() OVER (PARTITION BY r.driver_id, r.constructor_id ORDER BY g.date NULLS FIRST, r.race_id, r.result_id) AS kt
  FROM clean_results r JOIN current_races g ON r.race_id = g.race_id
  WHERE r.driver_id IS NOT NULL AND r.constructor_id IS NOT NULL),
spells AS (
  SELECT driver_id, constructor_id, k - kt AS island, min(k) AS first_k, arg_min(race_id, k) AS first_race_id,
         arg_min(date, k) AS first_date, arg_max(race_id, k) AS last_race_id, arg_max(date, k) AS last_date,
         count(*) AS starts
  FROM entries GROUP BY driver_id, constructor_id, k - kt)
SELECT driver_id, CAST(row_number() OVER (PARTITION BY driver_id ORDER BY first_k) AS INTEGER) AS stint, constructor_id,
       first_race_id, first_date, last_race_id, last_date, starts
FROM spells
