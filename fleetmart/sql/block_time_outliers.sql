-- Legs far from their route's median block time, in median absolute deviations.
WITH legs AS (
  SELECT flightid, departureairport, arrivalairport,
         CAST(epoch_us(actualarrival) - epoch_us(actualdeparture) AS DOUBLE) / 60000000.0::DOUBLE AS block_minutes
  FROM flights
  WHERE actualdeparture IS NOT NULL AND actualarrival IS NOT NULL AND departureairport IS NOT NULL AND arrivalairport IS NOT NULL
), med AS (
  SELECT departureairport, arrivalairport, median(block_minutes) AS route_median
  FROM legs GROUP BY 1, 2 HAVING COUNT(*) >= 20
), j AS (SELECT legs.*, med.route_median FROM legs JOIN med USING (departureairport, arrivalairport)),
mad AS (SELECT departureairport, arrivalairport, median(abs(block_minutes - route_median)) AS route_mad FROM j GROUP BY 1, 2)
SELECT flightid, departureairport, arrivalairport, block_minutes, route_median, route_mad
FROM j JOIN mad USING (departureairport, arrivalairport)
WHERE abs(block_minutes - route_median) > 3 * route_mad
