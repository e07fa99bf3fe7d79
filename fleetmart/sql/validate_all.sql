-- Business rules in order, each on the survivors of the previous ones: rows dropped (BR8: repaired) per rule.
WITH me AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY maintenanceid ORDER BY aircraftregistration NULLS FIRST, airport NULLS FIRST,
           starttime NULLS FIRST, duration NULLS FIRST, kind NULLS FIRST, mel NULLS FIRST) AS r
    FROM maintenanceevents) WHERE r = 1
), f1 AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY flightid ORDER BY aircraftregistration NULLS FIRST, scheduleddeparture NULLS FIRST,
           scheduledarrival NULLS FIRST, departureairport NULLS FIRST, arrivalairport NULLS FIRST, actualdeparture NULLS FIRST,
           actualarrival NULLS FIRST, cancelled NULLS FIRST, delaycode NULLS FIRST) AS r
    FROM flights) WHERE r = 1
), me_tag AS (
  SELECT CASE
    WHEN mel IS NOT NULL AND mel NOT IN ('A', 'B', 'C', 'D') THEN 'BR6'
    WHEN airport IS NULL THEN 'BR7'
    WHEN kind = 'Maintenance' AND duration > 86400 THEN 'BR10a'
    WHEN kind = 'Delay' AND duration > 3600 THEN 'BR10b'
    WHEN kind = 'AircraftOnGround' AND (duration < 3600 OR duration > 86400) THEN 'BR10c'
    WHEN kind = 'Revision' AND (duration < 86400 OR duration > 2678400) THEN 'BR10d' END AS rule
  FROM me
), oi AS (
  SELECT o.*, CASE WHEN regexp_full_match(substr(flightid, 1, 6), '[0-9]{6}') THEN
           CAST(try_strptime(printf('%04d-%s-%s',
                CASE WHEN CAST(substr(flightid, 5, 2) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END + CAST(substr(flightid, 5, 2) AS INTEGER),
                substr(flightid, 3, 2), substr(flightid, 1, 2)), '%Y-%m-%d') AS DATE) END AS encoded
  FROM operationinterruption o
), fstat AS (
  SELECT flightid, bool_or(delaycode IS NOT NULL) AS delayed FROM f1 WHERE flightid IS NOT NULL GROUP BY 1
), oi_tag AS (
  SELECT CASE WHEN fstat.flightid IS NULL THEN 'BR9a' WHEN NOT fstat.delayed THEN 'BR9b' END AS rule
  FROM oi LEFT JOIN fstat ON oi.flightid = fstat.flightid
), f1_tag AS (
  SELECT f1.*, CASE
    WHEN flightid IS NULL OR NOT regexp_full_match(flightid, '[0-9]{6}-[A-Z]{3}-[A-Z]{3}-[0-9]{4}-[A-Z]{2}-[A-Z]{3}') THEN 'BR12'
    WHEN scheduledarrival <= scheduleddeparture THEN 'BR13'
    WHEN actualarrival <= actualdeparture THEN 'BR18'
    WHEN scheduledarrival - scheduleddeparture > INTERVAL 24 HOUR THEN 'BR14' END AS rule
  FROM f1
), f2 AS (
  SELECT * EXCLUDE (rule), LAG(scheduledarrival) OVER (
      PARTITION BY aircraftregistration
      ORDER BY scheduleddeparture, scheduledarrival NULLS FIRST, flightid NULLS FIRST, departureairport NULLS FIRST,
               arrivalairport NULLS FIRST, actualdeparture NULLS FIRST, actualarrival NULLS FIRST,
               cancelled NULLS FIRST, delaycode NULLS FIRST) AS prev
  FROM f1_tag WHERE rule IS NULL
), f2_tag AS (
  SELECT CASE
    WHEN aircraftregistration IS NOT NULL AND scheduleddeparture < prev THEN 'BR16'
    WHEN NOT (COALESCE(departureairport = string_split(flightid, '-')[2], FALSE)
          AND COALESCE(arrivalairport = string_split(flightid, '-')[3], FALSE)) THEN 'BR17' END AS rule
  FROM f2
), counts AS (
  SELECT 'BR1' AS rule, COUNT(*) - COUNT(DISTINCT workpackageid) - MAX(CASE WHEN workpackageid IS NULL THEN 1 ELSE 0 END) AS n FROM workpackages
  UNION ALL SELECT 'BR2', COUNT(*) - COUNT(DISTINCT workorderid) - MAX(CASE WHEN workorderid IS NULL THEN 1 ELSE 0 END) FROM workorders
  UNION ALL SELECT 'BR3', (SELECT COUNT(*) FROM maintenanceevents) - (SELECT COUNT(*) FROM me)
  UNION ALL SELECT 'BR4', COUNT(*) - COUNT(DISTINCT file) - MAX(CASE WHEN file IS NULL THEN 1 ELSE 0 END) FROM attachments
  UNION ALL SELECT 'BR11', (SELECT COUNT(*) FROM flights) - (SELECT COUNT(*) FROM f1)
  UNION ALL SELECT 'BR5', COUNT(*) FROM technicallogbookorders WHERE reporteurclass IS NULL OR reporteurclass NOT IN ('PIREP', 'MAREP')
  UNION ALL SELECT 'BR8', COUNT(*) FROM oi WHERE encoded IS NOT NULL AND (departure IS NULL OR CAST(departure AS DATE) <> encoded)
  UNION ALL SELECT rule, COUNT(*) FROM me_tag WHERE rule IS NOT NULL GROUP BY rule
  UNION ALL SELECT rule, COUNT(*) FROM oi_tag WHERE rule IS NOT NULL GROUP BY rule
  UNION ALL SELECT rule, COUNT(*) FROM f1_tag WHERE rule IS NOT NULL GROUP BY rule
  UNION ALL SELECT rule, COUNT(*) FROM f2_tag WHERE rule IS NOT NULL GROUP BY rule
), listed(rule, table_name) AS (
  VALUES ('BR1', 'workpackages'), ('BR2', 'workorders'), ('BR3', 'maintenanceevents'), ('BR4', 'attachments'),
         ('BR11', 'flights'), ('BR5', 'technicallogbookorders'), ('BR6', 'maintenanceevents'), ('BR7', 'maintenanceevents'),
         ('BR8', 'operationinterruption'), ('BR9a', 'operationinterruption'), ('BR9b', 'operationinterruption'),
         ('BR10a', 'maintenanceevents'), ('BR10b', 'maintenanceevents'), ('BR10c', 'maintenanceevents'),
         ('BR10d', 'maintenanceevents'), ('BR12', 'flights'), ('BR13', 'flights'), ('BR18', 'flights'), ('BR14', 'flights'),
         ('BR16', 'flights'), ('BR17', 'flights')
)
SELECT l.rule, l.table_name,
       CASE WHEN l.rule IN ('BR10a', 'BR10b', 'BR10c', 'BR10d', 'BR17') THEN 'warning' ELSE 'error' END AS severity,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS violations
FROM listed l LEFT JOIN counts c ON l.rule = c.rule
