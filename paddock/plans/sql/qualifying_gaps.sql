WITH best AS (
  SELECT qualify_id, race_id, driver_id, position,
         least(CASE WHEN regexp_matches(q1, '^\d+:\d{2}\.\d{3}$') THEN CAST(split_part(q1, ':', 1) AS BIGINT) * 60000 + CAST(replace(split_part(q1, ':', 2), '.', '') AS BIGINT) END,
               CASE WHEN regexp_matches(q2, '^\d+:\d{2}\.\d{3}$') THEN CAST(split_part(q2, ':', 1) AS BIGINT) * 60000 + CAST(replace(split_part(q2, ':', 2), '.', '') AS BIGINT) END,
               CASE WHEN regexp_matches(q3, '^\d+:\d{2}\.\d{3}$') THEN CAST(split_part(q3, ':', 1) AS BIGINT) * 60000 + CAST(replace(split_part(q3, ':', 2), '.', '') AS BIGINT) END) AS best_ms
  FROM quali)
SELECT qualify_id, race_id, driver_id, position, best_ms, pole_ms, best_ms - pole_ms AS gap_ms,
       100.0 * (best_ms - pole_ms) / pole_ms AS gap_pct
FROM (SELECT *, min(best_ms) OVER (PARTITION BY race_id) AS pole_ms FROM best) t
