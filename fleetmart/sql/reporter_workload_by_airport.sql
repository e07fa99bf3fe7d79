-- Logbook reports per hundred departures, per home airport and month.
WITH latest AS (
  SELECT * FROM flights
  QUALIFY flightid IS NULL OR ROW_NUMBER() OVER (
    PARTITION BY flightid ORDER BY actualarrival DESC NULLS LAST, actualdeparture DESC NULLS LAST, aircraftregistration DESC NULLS LAST,
    scheduleddeparture DESC, scheduledarrival DESC, departureairport DESC NULLS LAST, arrivalairport DESC NULLS LAST,
    cancelled DESC NULLS LAST, delaycode DESC NULLS LAST) = 1
), r AS (
  SELECT p.airport, strftime(t.reportingdate, '%Y-%m') AS monthID, COUNT(*) AS reports
  FROM technicallogbookorders t JOIN personnel_lookup p ON t.reporteurid = p.reporteurid
  WHERE t.reportingdate IS NOT NULL AND p.airport IS NOT NULL AND p.airport <> 'UNK'
  GROUP BY 1, 2
), d AS (
  SELECT departureairport AS airport, strftime(scheduleddeparture, '%Y-%m') AS monthID, COUNT(*) AS departures
  FROM latest WHERE cancelled IS NOT TRUE AND departureairport IS NOT NULL GROUP BY 1, 2
)
SELECT r.airport, r.monthID, CAST(r.reports AS BIGINT) AS reports, CAST(d.departures AS BIGINT) AS departures,
       CAST(r.reports AS DOUBLE) * 100.0 / d.departures AS reports_per_100_departures
FROM r JOIN d ON r.airport = d.airport AND r.monthID = d.monthID
