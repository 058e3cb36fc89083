SELECT race_id, count(*) AS entries, count(position) AS classified,
       count(*) FILTER (WHERE status_id = 1 OR status_id BETWEEN 11 AND 19) AS finished,
       count(*) FILTER (WHERE position_text = 'R') AS retired,
       count(*) FILTER (WHERE position_text = 'D') AS disqualified,
       count(*) FILTER (WHERE position_text = 'W') AS withdrawn,
       count(*) FILTER (WHERE grid = 0) AS pit_lane_starts
FROM clean_results WHERE race_id IS NOT NULL GROUP BY race_id
