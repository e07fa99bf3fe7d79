-- Per aircraft and scheduled-departure day: unrounded sums of the leg measures.
SELECT aircraftregistration AS aircraftID,
       CAST(scheduleddeparture AS DATE) AS timeID,
       CAST(SUM(COALESCE(epoch_us(actualarrival) - epoch_us(actualdeparture), 0)) AS DOUBLE) / 3600000000.0::DOUBLE AS flightHours,
       CAST(SUM(CASE WHEN cancelled THEN 0 ELSE 1 END) AS BIGINT) AS flightCycles,
       CAST(COUNT(delaycode) AS BIGINT) AS delays,
       CAST(COALESCE(SUM(CASE WHEN delaycode IS NOT NULL THEN epoch_us(actualdeparture) - epoch_us(scheduleddeparture) ELSE 0 END), 0) AS DOUBLE) / 60000000.0::DOUBLE AS delayedMinutes,
       CAST(SUM(CASE WHEN cancelled THEN 1 ELSE 0 END) AS BIGINT) AS cancellations
FROM flights
WHERE aircraftregistration IS NOT NULL
GROUP BY 1, 2
