SELECT raceId, NULLIF(date, '\N') AS date, NULLIF(time, '\N') AS time,
       CASE WHEN regexp_matches(date || ' ' || time, '^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$')
            THEN try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') END AS race_timestamp
FROM races WHERE file_date = DATE '2021-03-21'
