SELECT DISTINCT raceId, driverId, lap, position, time, millisecond FROM lap_times
