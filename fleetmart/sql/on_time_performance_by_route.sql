-- Monthly on-time performance per route.
SELECT departureairport, arrivalairport, strftime(scheduleddeparture, '%Y-%m') AS monthID,
       CAST(COUNT(*) AS BIGINT) AS flights,
       CAST(COUNT(*) FILTER (WHERE cancelled) AS BIGINT) AS cancelled,
       CAST(COUNT(delaycode) AS BIGINT) AS delayed,
       CAST(SUM(epoch_us(actualdeparture) - epoch_us(scheduleddeparture)) FILTER (WHERE delaycode IS NOT NULL) AS DOUBLE)
         / COUNT(epoch_us(actualdeparture)) FILTER (WHERE delaycode IS NOT NULL) / 60000000.0::DOUBLE AS avg_delay_minutes
FROM flights
WHERE departureairport IS NOT NULL AND arrivalairport IS NOT NULL
GROUP BY 1, 2, 3
