-- Rule BR16: departures before the previous slot of the same aircraft arrives.
WITH o AS (
  SELECT *, LAG(scheduledarrival) OVER (
      PARTITION BY aircraftregistration
      ORDER BY scheduleddeparture, scheduledarrival NULLS FIRST, flightid NULLS FIRST, departureairport NULLS FIRST,
               arrivalairport NULLS FIRST, actualdeparture NULLS FIRST, actualarrival NULLS FIRST,
               cancelled NULLS FIRST, delaycode NULLS FIRST) AS previous_arrival
  FROM flights WHERE aircraftregistration IS NOT NULL
)
SELECT * FROM o WHERE scheduleddeparture < previous_arrival
