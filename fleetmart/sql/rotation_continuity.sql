-- Legs departing from another airport than the previous leg arrived at.
WITH legs AS (
  SELECT DISTINCT * FROM flights WHERE aircraftregistration IS NOT NULL AND cancelled IS NOT TRUE
), o AS (
  SELECT *, LAG(arrivalairport) OVER w AS prev_arr, ROW_NUMBER() OVER w AS rn
  FROM legs
  WINDOW w AS (PARTITION BY aircraftregistration ORDER BY scheduleddeparture NULLS FIRST, flightid NULLS FIRST,
               scheduledarrival NULLS FIRST, departureairport NULLS FIRST, arrivalairport NULLS FIRST,
               actualdeparture NULLS FIRST, actualarrival NULLS FIRST, cancelled NULLS FIRST, delaycode NULLS FIRST)
)
SELECT aircraftregistration, flightid, scheduleddeparture, departureairport, prev_arr AS previous_arrivalairport
FROM o WHERE rn > 1 AND NOT COALESCE(departureairport = prev_arr, FALSE)
