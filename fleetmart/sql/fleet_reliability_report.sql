-- Interruptions and defect reports per aircraft model and month.
WITH legs AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (
      PARTITION BY flightid
      ORDER BY aircraftregistration NULLS FIRST, scheduleddeparture NULLS FIRST, scheduledarrival NULLS FIRST,
               departureairport NULLS FIRST, arrivalairport NULLS FIRST, actualdeparture NULLS FIRST,
               actualarrival NULLS FIRST, cancelled NULLS FIRST, delaycode NULLS FIRST) AS r
    FROM flights WHERE flightid IS NOT NULL) WHERE r = 1
), models AS (
  SELECT DISTINCT aircraft_reg_code AS reg, COALESCE(aircraft_model, 'UNK') AS model, COALESCE(manufacturer, 'UNK') AS manufacturer
  FROM aircraft_lookup
), activity AS (
  SELECT aircraftregistration AS reg, strftime(scheduleddeparture, '%Y-%m') AS monthID, 1 AS leg,
         COALESCE(epoch_us(actualarrival) - epoch_us(actualdeparture), 0) AS us,
         CAST(flightid IN (SELECT flightid FROM operationinterruption) AS INTEGER) AS held, 0 AS pilot, 0 AS maintenance
  FROM legs
  UNION ALL
  SELECT aircraftregistration, strftime(reportingdate, '%Y-%m'), 0, 0, 0,
         CAST(COALESCE(reporteurclass = 'PIREP', FALSE) AS INTEGER), CAST(COALESCE(reporteurclass = 'MAREP', FALSE) AS INTEGER)
  FROM (SELECT DISTINCT * FROM technicallogbookorders WHERE reportingdate IS NOT NULL)
), summed AS (
  SELECT COALESCE(manufacturer, 'UNK') AS manufacturer, COALESCE(model, 'UNK') AS model, monthID,
         CAST(SUM(leg) AS BIGINT) AS legs, CAST(SUM(us) AS DOUBLE) / 3600000000.0::DOUBLE AS flight_hours,
         CAST(SUM(held) AS BIGINT) AS interrupted, CAST(SUM(pilot) AS BIGINT) AS pilot_reports,
         CAST(SUM(maintenance) AS BIGINT) AS maintenance_reports
  FROM activity LEFT JOIN models USING (reg) WHERE reg IS NOT NULL GROUP BY 1, 2, 3
)
SELECT manufacturer, model, monthID, legs, flight_hours, interrupted,
       1.0::DOUBLE - CAST(interrupted AS DOUBLE) / NULLIF(legs, 0) AS reliability, pilot_reports, maintenance_reports,
       CASE WHEN flight_hours > 0 THEN 100.0::DOUBLE * (pilot_reports + maintenance_reports) / flight_hours END AS reports_per_100_hours
FROM summed
