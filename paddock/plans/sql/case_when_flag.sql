SELECT resultId, position, CASE WHEN position = 1 THEN 1 ELSE 0 END AS win FROM results
