-- Running total of daily flight hours per aircraft.
WITH d AS (
  SELECT aircraftregistration AS aircraftID, CAST(scheduleddeparture AS DATE) AS timeID,
         SUM(COALESCE(epoch_us(actualarrival) - epoch_us(actualdeparture), 0)) AS us
  FROM flights WHERE aircraftregistration IS NOT NULL GROUP BY 1, 2
)
SELECT aircraftID, timeID, CAST(us AS DOUBLE) / 3600000000.0::DOUBLE AS flightHours,
       CAST(SUM(us) OVER (PARTITION BY aircraftID ORDER BY timeID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 3600000000.0::DOUBLE AS cumulative_hours
FROM d
