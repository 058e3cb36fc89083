WITH numbered AS (SELECT *, row_number() OVER () AS line FROM results WHERE resultId IS NOT NULL),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY resultId ORDER BY line DESC) AS pick FROM numbered) t
         WHERE pick = 1)
SELECT n.resultId AS result_id,
       CASE WHEN n.constructorId IS NOT DISTINCT FROM l.constructorId AND n.driverId IS NOT DISTINCT FROM l.driverId
             AND n.fastestLap IS NOT DISTINCT FROM l.fastestLap AND n.fastestLapSpeed IS NOT DISTINCT FROM l.fastestLapSpeed
             AND n.fastestLapTime IS NOT DISTINCT FROM l.fastestLapTime AND n.grid IS NOT DISTINCT FROM l.grid
             AND n.laps IS NOT DISTINCT FROM l.laps AND n.milliseconds IS NOT DISTINCT FROM l.milliseconds
             AND n.number IS NOT DISTINCT FROM l.number AND n.points IS NOT DISTINCT FROM l.points
             AND n.position IS NOT DISTINCT FROM l.position AND n.positionOrder IS NOT DISTINCT FROM l.positionOrder
             AND n.positionText IS NOT DISTINCT FROM l.positionText AND n.raceId IS NOT DISTINCT FROM l.raceId
             AND n.rank IS NOT DISTINCT FROM l.rank AND n.statusId IS NOT DISTINCT FROM l.statusId
             AND n.time IS NOT DISTINCT FROM l.time
            THEN 'repeated_line' ELSE 'superseded' END AS reason,
       count(*) AS lines
FROM numbered n JOIN last l ON n.resultId = l.resultId AND n.line <> l.line
GROUP BY 1, 2
UNION ALL
SELECT resultId, 'null_key', 1 FROM last WHERE raceId IS NULL OR driverId IS NULL OR constructorId IS NULL
UNION ALL
SELECT resultId, 'unknown_race', 1 FROM last
WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND constructorId IS NOT NULL
  AND raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)
UNION ALL
SELECT resultId, 'unknown_driver', 1 FROM last
WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND constructorId IS NOT NULL
  AND driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
UNION ALL
SELECT resultId, 'unknown_constructor', 1 FROM last
WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND constructorId IS NOT NULL
  AND constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)
