WITH wins AS (
  SELECT r.driver_id, r.race_id, CAST(try_strptime(g.date, '%Y-%m-%d') AS DATE) AS day
  FROM clean_results r JOIN current_races g ON r.race_id = g.race_id
  WHERE r.position = 1 AND r.driver_id IS NOT NULL AND regexp_matches(g.date, '^\d{4}-\d{2}-\d{2}$')
    AND try_strptime(g.date, '%Y-%m-%d') IS NOT NULL),
first AS (SELECT driver_id, race_id, day FROM (
  SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY day, race_id) AS pick FROM wins) t WHERE pick = 1)
SELECT f.driver_id, f.race_id AS first_win_race_id, f.day AS first_win_date,
       CAST(f.day - d.dob AS INTEGER) AS age_days
FROM first f LEFT JOIN current_drivers d ON f.driver_id = d.driver_id
