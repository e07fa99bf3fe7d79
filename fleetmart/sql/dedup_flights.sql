-- One row per flight id: the first by the other columns in table order.
SELECT aircraftregistration, scheduleddeparture, scheduledarrival, flightid, departureairport, arrivalairport,
       actualdeparture, actualarrival, cancelled, delaycode
FROM (
  SELECT *, ROW_NUMBER() OVER (
      PARTITION BY flightid
      ORDER BY aircraftregistration NULLS FIRST, scheduleddeparture NULLS FIRST, scheduledarrival NULLS FIRST,
               departureairport NULLS FIRST, arrivalairport NULLS FIRST, actualdeparture NULLS FIRST,
               actualarrival NULLS FIRST, cancelled NULLS FIRST, delaycode NULLS FIRST) AS r
  FROM flights)
WHERE r = 1
