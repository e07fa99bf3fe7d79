-- Reactionary delays: delayed legs whose inbound leg arrived late or within the minimum turn.
WITH latest AS (
  SELECT * FROM flights
  QUALIFY flightid IS NULL OR ROW_NUMBER() OVER (
    PARTITION BY flightid ORDER BY actualarrival DESC NULLS LAST, actualdeparture DESC NULLS LAST, aircraftregistration DESC NULLS LAST,
    scheduleddeparture DESC, scheduledarrival DESC, departureairport DESC NULLS LAST, arrivalairport DESC NULLS LAST,
    cancelled DESC NULLS LAST, delaycode DESC NULLS LAST) = 1
), legs AS (
  SELECT DISTINCT * FROM latest WHERE aircraftregistration IS NOT NULL AND cancelled IS NOT TRUE
), o AS (
  SELECT *, LAG(arrivalairport) OVER w AS prev_arr, LAG(actualarrival) OVER w AS prev_act, ROW_NUMBER() OVER w AS rn
  FROM legs
  WINDOW w AS (PARTITION BY aircraftregistration ORDER BY scheduleddeparture NULLS FIRST, flightid NULLS FIRST,
               scheduledarrival NULLS FIRST, departureairport NULLS FIRST, arrivalairport NULLS FIRST,
               actualdeparture NULLS FIRST, actualarrival NULLS FIRST, cancelled NULLS FIRST, delaycode NULLS FIRST)
), g AS (
  SELECT departureairport, strftime(scheduleddeparture, '%Y-%m') AS monthID,
         COUNT(*) FILTER (WHERE delaycode IS NOT NULL) AS delayed,
         COUNT(*) FILTER (WHERE delaycode IS NOT NULL AND rn > 1 AND departureairport = prev_arr AND prev_act IS NOT NULL
                          AND epoch_us(scheduleddeparture) - epoch_us(prev_act) < 30 * 60000000) AS reactionary
  FROM o WHERE departureairport IS NOT NULL GROUP BY 1, 2
)
SELECT departureairport, monthID, CAST(delayed AS BIGINT) AS delayed, CAST(reactionary AS BIGINT) AS reactionary,
       CAST(reactionary AS DOUBLE) / delayed AS reactionary_share
FROM g WHERE delayed > 0
