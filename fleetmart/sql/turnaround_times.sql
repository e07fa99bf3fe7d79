-- Turnaround minutes per airport between an arrival and the next departure.
WITH legs AS (
  SELECT DISTINCT * FROM flights WHERE aircraftregistration IS NOT NULL AND cancelled IS NOT TRUE
), o AS (
  SELECT *, LAG(arrivalairport) OVER w AS prev_arr, LAG(actualarrival) OVER w AS prev_act
  FROM legs
  WINDOW w AS (PARTITION BY aircraftregistration ORDER BY scheduleddeparture NULLS FIRST, flightid NULLS FIRST,
               scheduledarrival NULLS FIRST, departureairport NULLS FIRST, arrivalairport NULLS FIRST,
               actualdeparture NULLS FIRST, actualarrival NULLS FIRST, cancelled NULLS FIRST, delaycode NULLS FIRST)
), t AS (
  SELECT departureairport, epoch_us(actualdeparture) - epoch_us(prev_act) AS us FROM o
  WHERE departureairport = prev_arr AND actualdeparture IS NOT NULL AND prev_act IS NOT NULL
)
SELECT departureairport, CAST(COUNT(*) AS BIGINT) AS turnarounds,
       CAST(SUM(us) AS DOUBLE) / COUNT(us) / 60000000.0::DOUBLE AS avg_minutes,
       MIN(us) / 60000000.0::DOUBLE AS min_minutes, MAX(us) / 60000000.0::DOUBLE AS max_minutes
FROM t GROUP BY 1
