-- The ten aircraft with most delayed minutes per month, ties kept.
WITH c AS (
  SELECT strftime(CAST(scheduleddeparture AS DATE), '%Y-%m') AS monthID, aircraftregistration AS aircraftID,
         CAST(COALESCE(SUM(CASE WHEN delaycode IS NOT NULL THEN epoch_us(actualdeparture) - epoch_us(scheduleddeparture) ELSE 0 END), 0) AS DOUBLE) / 60000000.0::DOUBLE AS delayed_minutes
  FROM flights WHERE aircraftregistration IS NOT NULL GROUP BY 1, 2
), r AS (SELECT *, RANK() OVER (PARTITION BY monthID ORDER BY delayed_minutes DESC) AS rank FROM c)
SELECT monthID, aircraftID, delayed_minutes, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
