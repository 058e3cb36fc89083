SELECT race_id, best.millisecond AS best_ms, best.driver_id AS driver_id, best.lap AS lap
FROM (SELECT raceId AS race_id, min({'millisecond': millisecond, 'driver_id': driverId, 'lap': lap}) AS best
      FROM lap_times WHERE millisecond IS NOT NULL GROUP BY raceId) t
