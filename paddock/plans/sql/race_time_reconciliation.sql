SELECT r.result_id, r.race_id, r.driver_id, r.milliseconds, r.laps, t.lap_rows, t.timed_laps, t.lap_sum_ms,
       r.milliseconds - t.lap_sum_ms AS diff_ms
FROM clean_results r JOIN (SELECT race_id, driver_id, count(DISTINCT lap) AS lap_rows, count(millisecond) AS timed_laps,
                                  sum(millisecond) AS lap_sum_ms FROM laps GROUP BY race_id, driver_id) t
  ON r.race_id = t.race_id AND r.driver_id = t.driver_id
WHERE r.milliseconds IS NOT NULL
