WITH rows AS (
  SELECT DISTINCT driverId AS driver_id, NULLIF(code, '\N') AS code, dob, NULLIF(driverRef, '\N') AS driver_ref,
         name.forename || ' ' || name.surname AS name, NULLIF(nationality, '\N') AS nationality, number, file_date
  FROM drivers WHERE driverId IS NOT NULL),
marked AS (
  SELECT *, lag(file_date) OVER w IS NULL
            OR code IS DISTINCT FROM lag(code) OVER w OR dob IS DISTINCT FROM lag(dob) OVER w
            OR driver_ref IS DISTINCT FROM lag(driver_ref) OVER w OR name IS DISTINCT FROM lag(name) OVER w
            OR nationality IS DISTINCT FROM lag(nationality) OVER w OR number IS DISTINCT FROM lag(number) OVER w AS starts
  FROM rows WINDOW w AS (PARTITION BY driver_id ORDER BY file_date))
SELECT driver_id, code, dob, driver_ref, name, nationality, number, file_date AS valid_from,
       lead(file_date) OVER (PARTITION BY driver_id ORDER BY file_date) AS valid_to,
       lead(file_date) OVER (PARTITION BY driver_id ORDER BY file_date) IS NULL AS is_current
FROM marked WHERE starts
