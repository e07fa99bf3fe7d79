-- Daily utilization fact: key-checked, rounded half to even and capped.
WITH fk AS (
  SELECT aircraftregistration AS aircraftID, CAST(scheduleddeparture AS DATE) AS timeID,
         CAST(SUM(COALESCE(epoch_us(actualarrival) - epoch_us(actualdeparture), 0)) AS DOUBLE) / 3600000000.0::DOUBLE AS flightHours,
         SUM(CASE WHEN cancelled THEN 0 ELSE 1 END) AS flightCycles,
         COUNT(delaycode) AS delays,
         CAST(COALESCE(SUM(CASE WHEN delaycode IS NOT NULL THEN epoch_us(actualdeparture) - epoch_us(scheduleddeparture) ELSE 0 END), 0) AS DOUBLE) / 60000000.0::DOUBLE AS delayedMinutes,
         SUM(CASE WHEN cancelled THEN 1 ELSE 0 END) AS cancellations
  FROM flights WHERE aircraftregistration IS NOT NULL GROUP BY 1, 2
), mk AS (
  SELECT aircraftregistration AS aircraftID, CAST(starttime AS DATE) AS timeID,
         COUNT(*) FILTER (WHERE kind IN ('Maintenance', 'Revision')) AS scheduledOutOfService,
         COUNT(*) FILTER (WHERE kind IN ('Delay', 'AircraftOnGround', 'Safety')) AS unScheduledOutOfService
  FROM maintenanceevents WHERE aircraftregistration IS NOT NULL GROUP BY 1, 2
), joined AS (
  SELECT COALESCE(fk.aircraftID, mk.aircraftID) AS aircraftID, COALESCE(fk.timeID, mk.timeID) AS timeID,
         COALESCE(mk.scheduledOutOfService, 0) AS scheduledOutOfService,
         COALESCE(mk.unScheduledOutOfService, 0) AS unScheduledOutOfService,
         COALESCE(fk.flightHours, 0) AS flightHours, COALESCE(fk.flightCycles, 0) AS flightCycles,
         COALESCE(fk.delays, 0) AS delays, COALESCE(fk.delayedMinutes, 0) AS delayedMinutes,
         COALESCE(fk.cancellations, 0) AS cancellations
  FROM fk FULL JOIN mk ON fk.aircraftID = mk.aircraftID AND fk.timeID = mk.timeID
), aircraft AS (
  SELECT aircraftregistration AS ID FROM flights UNION SELECT aircraftregistration FROM technicallogbookorders
), people AS (
  SELECT DISTINCT reporteurid AS ID FROM technicallogbookorders
), lo AS (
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
), bounds AS (
  SELECT CAST(lo.v AS DATE) AS lo,
         CASE WHEN hi.v = CAST(CAST(hi.v AS DATE) AS TIMESTAMP) THEN CAST(hi.v AS DATE) ELSE CAST(hi.v AS DATE) + 1 END AS hi
  FROM lo, hi
), days AS (
  SELECT CAST(d AS DATE) AS ID, strftime(d, '%Y-%m') AS monthID
  FROM bounds, generate_series(CAST(bounds.lo AS TIMESTAMP), CAST(bounds.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
  WHERE bounds.lo <= bounds.hi
), months AS (
  SELECT DISTINCT monthID AS ID FROM days
), ucheck AS (
  SELECT joined.*,
         CASE WHEN aircraftID NOT IN (SELECT ID FROM aircraft WHERE ID IS NOT NULL) THEN 'aircraftID'
              WHEN timeID NOT IN (SELECT ID FROM days) THEN 'timeID' END AS failed_column
  FROM joined
), counts AS (
  SELECT aircraftregistration AS aircraftID, strftime(reportingdate, '%Y-%m') AS monthID, reporteurid AS personID, COUNT(*) AS counter
  FROM technicallogbookorders
  WHERE aircraftregistration IS NOT NULL AND reportingdate IS NOT NULL AND reporteurid IS NOT NULL
  GROUP BY 1, 2, 3
), lcheck AS (
  SELECT counts.*,
         CASE WHEN aircraftID NOT IN (SELECT ID FROM aircraft WHERE ID IS NOT NULL) THEN 'aircraftID'
              WHEN monthID NOT IN (SELECT ID FROM months) THEN 'monthID'
              WHEN personID NOT IN (SELECT ID FROM people WHERE ID IS NOT NULL) THEN 'personID' END AS failed_column
  FROM counts
)
SELECT aircraftID, timeID, CAST(LEAST(round_even(scheduledOutOfService, 0), 99) AS INTEGER) AS scheduledOutOfService, CAST(LEAST(round_even(unScheduledOutOfService, 0), 99) AS INTEGER) AS unScheduledOutOfService, CAST(LEAST(round_even(flightHours, 0), 99) AS INTEGER) AS flightHours, CAST(LEAST(round_even(flightCycles, 0), 99) AS INTEGER) AS flightCycles, CAST(LEAST(round_even(delays, 0), 99) AS INTEGER) AS delays, CAST(LEAST(round_even(delayedMinutes, 0), 999) AS INTEGER) AS delayedMinutes, CAST(LEAST(round_even(cancellations, 0), 99) AS INTEGER) AS cancellations
FROM ucheck WHERE failed_column IS NULL
