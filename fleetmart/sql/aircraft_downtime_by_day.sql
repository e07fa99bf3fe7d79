-- Minutes per aircraft and day covered by the union of its maintenance events.
WITH e AS (
  SELECT aircraftregistration AS r, starttime AS s, starttime + to_seconds(duration) AS e
  FROM maintenanceevents WHERE aircraftregistration IS NOT NULL AND duration > 0
), pieces AS (
  SELECT r, CAST(d AS DATE) AS day, GREATEST(s, d) AS ps, LEAST(e, d + INTERVAL 1 DAY) AS pe
  FROM e, generate_series(date_trunc('day', s), date_trunc('day', e - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY) AS g(d)
), g AS (SELECT r, day, ps, MAX(pe) AS me FROM pieces GROUP BY 1, 2, 3),
p AS (SELECT *, MAX(me) OVER (PARTITION BY r, day ORDER BY ps ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM g),
c AS (
  SELECT r, day, SUM(GREATEST(epoch_us(me) - epoch_us(GREATEST(ps, COALESCE(reach, ps))), 0)) AS us FROM p GROUP BY 1, 2
)
SELECT r AS aircraftregistration, day, CAST(us AS DOUBLE) / 60000000.0::DOUBLE AS downtime_minutes FROM c WHERE us > 0
