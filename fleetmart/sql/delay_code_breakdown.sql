-- Monthly delays per delay code as recorded.
SELECT delaycode, strftime(scheduleddeparture, '%Y-%m') AS monthID, CAST(COUNT(*) AS BIGINT) AS flights,
       CAST(COUNT(*) FILTER (WHERE cancelled) AS BIGINT) AS cancelled,
       CAST(COALESCE(SUM(epoch_us(actualdeparture) - epoch_us(scheduleddeparture)), 0) AS DOUBLE) / 60000000.0::DOUBLE AS delay_minutes
FROM flights WHERE delaycode IS NOT NULL
GROUP BY 1, 2
