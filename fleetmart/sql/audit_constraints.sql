-- Violations of the target's keys, references, not-null, check, width and range constraints.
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
), t_AircraftDimension AS (
  SELECT c.ID, COALESCE(l.aircraft_model, 'UNK') AS model, COALESCE(l.manufacturer, 'UNK') AS manufacturer
  FROM aircraft c LEFT JOIN aircraft_lookup l ON c.ID IS NOT DISTINCT FROM l.aircraft_reg_code
), t_PeopleDimension AS (
  SELECT c.reporteurid AS ID, COALESCE(p.airport, 'UNK') AS airport,
         CASE c.reporteurclass WHEN 'MAREP' THEN 'M' WHEN 'PIREP' THEN 'P' END AS role
  FROM (SELECT DISTINCT reporteurclass, reporteurid FROM technicallogbookorders) c
  LEFT JOIN personnel_lookup p ON c.reporteurid IS NOT DISTINCT FROM p.reporteurid
), t_TemporalDimension AS (
  SELECT ID, monthID FROM days
), t_Months AS (
  SELECT DISTINCT ID, CAST(substr(ID, 1, 4) AS INTEGER) AS y FROM months
), t_AircraftUtilization AS (
  SELECT aircraftID, timeID, CAST(LEAST(round_even(scheduledOutOfService, 0), 99) AS INTEGER) AS scheduledOutOfService, CAST(LEAST(round_even(unScheduledOutOfService, 0), 99) AS INTEGER) AS unScheduledOutOfService, CAST(LEAST(round_even(flightHours, 0), 99) AS INTEGER) AS flightHours, CAST(LEAST(round_even(flightCycles, 0), 99) AS INTEGER) AS flightCycles, CAST(LEAST(round_even(delays, 0), 99) AS INTEGER) AS delays, CAST(LEAST(round_even(delayedMinutes, 0), 999) AS INTEGER) AS delayedMinutes, CAST(LEAST(round_even(cancellations, 0), 99) AS INTEGER) AS cancellations FROM ucheck WHERE failed_column IS NULL
), t_LogBookReporting AS (
  SELECT aircraftID, monthID, personID, CAST(LEAST(counter, 99) AS INTEGER) AS counter FROM lcheck WHERE failed_column IS NULL
), audit AS (
SELECT 'AircraftDimension' AS table_name, 'pk' AS constraint_name, CAST((SELECT COUNT(*) FROM t_AircraftDimension WHERE ID IS NULL) + (SELECT COUNT(*) FROM t_AircraftDimension WHERE ID IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT ID FROM t_AircraftDimension WHERE ID IS NOT NULL)) AS BIGINT) AS violations
UNION ALL SELECT 'Months' AS table_name, 'pk' AS constraint_name, CAST((SELECT COUNT(*) FROM t_Months WHERE ID IS NULL) + (SELECT COUNT(*) FROM t_Months WHERE ID IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT ID FROM t_Months WHERE ID IS NOT NULL)) AS BIGINT) AS violations
UNION ALL SELECT 'TemporalDimension' AS table_name, 'pk' AS constraint_name, CAST((SELECT COUNT(*) FROM t_TemporalDimension WHERE ID IS NULL) + (SELECT COUNT(*) FROM t_TemporalDimension WHERE ID IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT ID FROM t_TemporalDimension WHERE ID IS NOT NULL)) AS BIGINT) AS violations
UNION ALL SELECT 'PeopleDimension' AS table_name, 'pk' AS constraint_name, CAST((SELECT COUNT(*) FROM t_PeopleDimension WHERE ID IS NULL) + (SELECT COUNT(*) FROM t_PeopleDimension WHERE ID IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT ID FROM t_PeopleDimension WHERE ID IS NOT NULL)) AS BIGINT) AS violations
UNION ALL SELECT 'AircraftUtilization' AS table_name, 'pk' AS constraint_name, CAST((SELECT COUNT(*) FROM t_AircraftUtilization WHERE aircraftID IS NULL OR timeID IS NULL) + (SELECT COUNT(*) FROM t_AircraftUtilization WHERE aircraftID IS NOT NULL AND timeID IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT aircraftID, timeID FROM t_AircraftUtilization WHERE aircraftID IS NOT NULL AND timeID IS NOT NULL)) AS BIGINT) AS violations
UNION ALL SELECT 'LogBookReporting' AS table_name, 'pk' AS constraint_name, CAST((SELECT COUNT(*) FROM t_LogBookReporting WHERE aircraftID IS NULL OR monthID IS NULL OR personID IS NULL) + (SELECT COUNT(*) FROM t_LogBookReporting WHERE aircraftID IS NOT NULL AND monthID IS NOT NULL AND personID IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT aircraftID, monthID, personID FROM t_LogBookReporting WHERE aircraftID IS NOT NULL AND monthID IS NOT NULL AND personID IS NOT NULL)) AS BIGINT) AS violations
UNION ALL SELECT 'TemporalDimension', 'fk_monthID', (SELECT COUNT(*) FROM t_TemporalDimension c WHERE c.monthID IS NOT NULL AND c.monthID NOT IN (SELECT ID FROM t_Months WHERE ID IS NOT NULL))
UNION ALL SELECT 'AircraftUtilization', 'fk_aircraftID', (SELECT COUNT(*) FROM t_AircraftUtilization c WHERE c.aircraftID IS NOT NULL AND c.aircraftID NOT IN (SELECT ID FROM t_AircraftDimension WHERE ID IS NOT NULL))
UNION ALL SELECT 'AircraftUtilization', 'fk_timeID', (SELECT COUNT(*) FROM t_AircraftUtilization c WHERE c.timeID IS NOT NULL AND c.timeID NOT IN (SELECT ID FROM t_TemporalDimension WHERE ID IS NOT NULL))
UNION ALL SELECT 'LogBookReporting', 'fk_aircraftID', (SELECT COUNT(*) FROM t_LogBookReporting c WHERE c.aircraftID IS NOT NULL AND c.aircraftID NOT IN (SELECT ID FROM t_AircraftDimension WHERE ID IS NOT NULL))
UNION ALL SELECT 'LogBookReporting', 'fk_monthID', (SELECT COUNT(*) FROM t_LogBookReporting c WHERE c.monthID IS NOT NULL AND c.monthID NOT IN (SELECT ID FROM t_Months WHERE ID IS NOT NULL))
UNION ALL SELECT 'LogBookReporting', 'fk_personID', (SELECT COUNT(*) FROM t_LogBookReporting c WHERE c.personID IS NOT NULL AND c.personID NOT IN (SELECT ID FROM t_PeopleDimension WHERE ID IS NOT NULL))
UNION ALL SELECT 'AircraftDimension', 'not_null_model', (SELECT COUNT(*) FROM t_AircraftDimension WHERE model IS NULL)
UNION ALL SELECT 'AircraftDimension', 'not_null_manufacturer', (SELECT COUNT(*) FROM t_AircraftDimension WHERE manufacturer IS NULL)
UNION ALL SELECT 'AircraftDimension', 'width_ID', (SELECT COUNT(*) FROM t_AircraftDimension WHERE length(CAST(ID AS VARCHAR)) > 6)
UNION ALL SELECT 'AircraftDimension', 'width_model', (SELECT COUNT(*) FROM t_AircraftDimension WHERE length(CAST(model AS VARCHAR)) > 100)
UNION ALL SELECT 'AircraftDimension', 'width_manufacturer', (SELECT COUNT(*) FROM t_AircraftDimension WHERE length(CAST(manufacturer AS VARCHAR)) > 100)
UNION ALL SELECT 'Months', 'not_null_y', (SELECT COUNT(*) FROM t_Months WHERE y IS NULL)
UNION ALL SELECT 'Months', 'width_ID', (SELECT COUNT(*) FROM t_Months WHERE length(CAST(ID AS VARCHAR)) > 7)
UNION ALL SELECT 'TemporalDimension', 'not_null_monthID', (SELECT COUNT(*) FROM t_TemporalDimension WHERE monthID IS NULL)
UNION ALL SELECT 'TemporalDimension', 'width_monthID', (SELECT COUNT(*) FROM t_TemporalDimension WHERE length(CAST(monthID AS VARCHAR)) > 7)
UNION ALL SELECT 'PeopleDimension', 'not_null_role', (SELECT COUNT(*) FROM t_PeopleDimension WHERE role IS NULL)
UNION ALL SELECT 'PeopleDimension', 'check_role', (SELECT COUNT(*) FROM t_PeopleDimension WHERE role IS NOT NULL AND role NOT IN ('P', 'M'))
UNION ALL SELECT 'PeopleDimension', 'width_ID', (SELECT COUNT(*) FROM t_PeopleDimension WHERE length(CAST(ID AS VARCHAR)) > 6)
UNION ALL SELECT 'PeopleDimension', 'width_airport', (SELECT COUNT(*) FROM t_PeopleDimension WHERE length(CAST(airport AS VARCHAR)) > 3)
UNION ALL SELECT 'PeopleDimension', 'width_role', (SELECT COUNT(*) FROM t_PeopleDimension WHERE length(CAST(role AS VARCHAR)) > 1)
UNION ALL SELECT 'AircraftUtilization', 'width_aircraftID', (SELECT COUNT(*) FROM t_AircraftUtilization WHERE length(CAST(aircraftID AS VARCHAR)) > 6)
UNION ALL SELECT 'AircraftUtilization', 'range_scheduledOutOfService', (SELECT COUNT(*) FROM t_AircraftUtilization WHERE abs(scheduledOutOfService) > 99)
UNION ALL SELECT 'AircraftUtilization', 'range_unScheduledOutOfService', (SELECT COUNT(*) FROM t_AircraftUtilization WHERE abs(unScheduledOutOfService) > 99)
UNION ALL SELECT 'AircraftUtilization', 'range_flightHours', (SELECT COUNT(*) FROM t_AircraftUtilization WHERE abs(flightHours) > 99)
UNION ALL SELECT 'AircraftUtilization', 'range_flightCycles', (SELECT COUNT(*) FROM t_AircraftUtilization WHERE abs(flightCycles) > 99)
UNION ALL SELECT 'AircraftUtilization', 'range_delays', (SELECT COUNT(*) FROM t_AircraftUtilization WHERE abs(delays) > 99)
UNION ALL SELECT 'AircraftUtilization', 'range_delayedMinutes', (SELECT COUNT(*) FROM t_AircraftUtilization WHERE abs(delayedMinutes) > 999)
UNION ALL SELECT 'AircraftUtilization', 'range_cancellations', (SELECT COUNT(*) FROM t_AircraftUtilization WHERE abs(cancellations) > 99)
UNION ALL SELECT 'LogBookReporting', 'not_null_counter', (SELECT COUNT(*) FROM t_LogBookReporting WHERE counter IS NULL)
UNION ALL SELECT 'LogBookReporting', 'width_aircraftID', (SELECT COUNT(*) FROM t_LogBookReporting WHERE length(CAST(aircraftID AS VARCHAR)) > 6)
UNION ALL SELECT 'LogBookReporting', 'width_monthID', (SELECT COUNT(*) FROM t_LogBookReporting WHERE length(CAST(monthID AS VARCHAR)) > 7)
UNION ALL SELECT 'LogBookReporting', 'width_personID', (SELECT COUNT(*) FROM t_LogBookReporting WHERE length(CAST(personID AS VARCHAR)) > 6)
UNION ALL SELECT 'LogBookReporting', 'range_counter', (SELECT COUNT(*) FROM t_LogBookReporting WHERE abs(counter) > 99)
)
SELECT table_name, constraint_name, CAST(violations AS BIGINT) AS violations FROM audit
