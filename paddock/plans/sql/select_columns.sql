SELECT resultId, raceId, driverId, points, position FROM results
