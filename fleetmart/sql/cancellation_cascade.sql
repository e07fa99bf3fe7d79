-- Cancelled legs whose aircraft's next leg of the day is cancelled too, per airport and month.
WITH legs AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (
      PARTITION BY flightid
      ORDER BY aircraftregistration NULLS FIRST, scheduleddeparture NULLS FIRST, scheduledarrival NULLS FIRST,
               departureairport NULLS FIRST, arrivalairport NULLS FIRST, actualdeparture NULLS FIRST,
               actualarrival NULLS FIRST, cancelled NULLS FIRST, delaycode NULLS FIRST) AS r
    FROM flights WHERE flightid IS NOT NULL) WHERE r = 1
), plain AS (
  SELECT upper(trim(aircraftregistration)) AS reg, upper(trim(departureairport)) AS departureairport, scheduleddeparture,
         COALESCE(cancelled, FALSE) AS cancelled,
         LEAD(COALESCE(cancelled, FALSE)) OVER (PARTITION BY upper(trim(aircraftregistration)), CAST(scheduleddeparture AS DATE)
                                                ORDER BY scheduleddeparture, flightid) AS next_cancelled
  FROM legs WHERE aircraftregistration IS NOT NULL
)
SELECT departureairport, strftime(scheduleddeparture, '%Y-%m') AS monthID, COUNT(*) AS cancelled_legs,
       COUNT(*) FILTER (WHERE next_cancelled) AS cascades,
       CAST(COUNT(*) FILTER (WHERE next_cancelled) AS DOUBLE) / COUNT(*) AS cascade_share
FROM plain WHERE cancelled AND departureairport IS NOT NULL
GROUP BY 1, 2
