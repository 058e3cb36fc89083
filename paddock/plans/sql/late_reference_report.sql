WITH dates AS (SELECT DISTINCT file_date FROM (SELECT file_date FROM races UNION ALL SELECT file_date FROM drivers
                                                UNION ALL SELECT file_date FROM constructors) d),
     race_from AS (SELECT raceId AS id, min(file_date) AS f FROM races WHERE raceId IS NOT NULL GROUP BY raceId),
     driver_from AS (SELECT driverId AS id, min(file_date) AS f FROM drivers WHERE driverId IS NOT NULL GROUP BY driverId),
     team_from AS (SELECT constructorId AS id, min(file_date) AS f FROM constructors WHERE constructorId IS NOT NULL
                   GROUP BY constructorId),
     line_from AS (SELECT r.f AS rf, d.f AS df, c.f AS cf FROM results x
                   LEFT JOIN race_from r ON x.raceId = r.id LEFT JOIN driver_from d ON x.driverId = d.id
                   LEFT JOIN team_from c ON x.constructorId = c.id),
     per_date AS (SELECT t.file_date, count(l.rf IS NULL OR TRUE) AS lines,
                         count(*) FILTER (WHERE l.rf <= t.file_date AND l.df <= t.file_date AND l.cf <= t.file_date) AS joinable,
                         count(*) FILTER (WHERE l.rf IS NULL OR l.rf > t.file_date) AS missing_race,
                         count(*) FILTER (WHERE l.df IS NULL OR l.df > t.file_date) AS missing_driver,
                         count(*) FILTER (WHERE l.cf IS NULL OR l.cf > t.file_date) AS missing_constructor
                  FROM dates t CROSS JOIN line_from l GROUP BY t.file_date)
SELECT file_date, lines, joinable, missing_race, missing_driver, missing_constructor,
       joinable - coalesce(lag(joinable) OVER (ORDER BY file_date), 0) AS newly_joinable
FROM per_date
