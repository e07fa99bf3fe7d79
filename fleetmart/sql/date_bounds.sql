-- First and last calendar day covering all activity.
WITH lo AS (
  SELECT MIN(v) AS v FROM (
    SELECT CAST(reportingdate AS TIMESTAMP) AS v FROM technicallogbookorders
    UNION ALL SELECT starttime FROM maintenanceevents
    UNION ALL SELECT scheduleddeparture FROM flights
    UNION ALL SELECT actualdeparture FROM flights)
), hi AS (
  SELECT MAX(v) AS v FROM (
    SELECT CAST(reportingdate AS TIMESTAMP) AS v FROM technicallogbookorders
    UNION ALL SELECT starttime + to_seconds(duration) FROM maintenanceevents
    UNION ALL SELECT scheduledarrival FROM flights
    UNION ALL SELECT actualarrival FROM flights)
)
SELECT CAST(lo.v AS DATE) AS lo,
       CASE WHEN hi.v = CAST(CAST(hi.v AS DATE) AS TIMESTAMP) THEN CAST(hi.v AS DATE)
            ELSE CAST(hi.v AS DATE) + 1 END AS hi
FROM lo, hi
