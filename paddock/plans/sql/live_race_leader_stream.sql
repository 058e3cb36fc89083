SELECT raceId AS race_id, lap, min(driverId) AS leader_id, count(DISTINCT driverId) AS leaders
FROM lap_times WHERE position = 1 GROUP BY raceId, lap
