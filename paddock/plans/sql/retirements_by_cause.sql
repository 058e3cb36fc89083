SELECT r.race_id, s.cause, count(*) AS retirements
FROM clean_results r LEFT JOIN (
  SELECT statusId, min(lower(trim(status, ' '))) AS cause FROM status
  WHERE trim(status, ' ') NOT IN ('', '\N') GROUP BY statusId) s ON r.status_id = s.statusId
WHERE r.position_text = 'R' AND r.race_id IS NOT NULL GROUP BY r.race_id, s.cause
