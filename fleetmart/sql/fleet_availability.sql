-- Monthly share of each active aircraft's minutes outside maintenance.
WITH e AS (
  SELECT aircraftregistration AS r, starttime AS s, starttime + to_seconds(duration) AS e
  FROM maintenanceevents WHERE aircraftregistration IS NOT NULL AND duration > 0
), pieces AS (
  SELECT r, CAST(d AS DATE) AS day, GREATEST(s, d) AS ps, LEAST(e, d + INTERVAL 1 DAY) AS pe
  FROM e, generate_series(date_trunc('day', s), date_trunc('day', e - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY) AS g(d)
), g AS (SELECT r, day, ps, MAX(pe) AS me FROM pieces GROUP BY 1, 2, 3),
p AS (SELECT *, MAX(me) OVER (PARTITION BY r, day ORDER BY ps ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM g),
daily AS (
  SELECT r, day, SUM(GREATEST(epoch_us(me) - epoch_us(GREATEST(ps, COALESCE(reach, ps))), 0)) AS us
  FROM p GROUP BY 1, 2
), down AS (
  SELECT r, strftime(day, '%Y-%m') AS monthID, CAST(SUM(us) AS DOUBLE) / 60000000.0::DOUBLE AS downtime_minutes
  FROM daily WHERE us > 0 GROUP BY 1, 2
), active AS (
  SELECT DISTINCT aircraftregistration AS r, strftime(scheduleddeparture, '%Y-%m') AS monthID FROM flights WHERE aircraftregistration IS NOT NULL
  UNION SELECT r, monthID FROM down
)
SELECT a.r AS aircraftregistration, a.monthID, COALESCE(d.downtime_minutes, 0.0) AS downtime_minutes,
       CAST(day(last_day(CAST(a.monthID || '-01' AS DATE))) AS INTEGER) AS days,
       1.0 - COALESCE(d.downtime_minutes, 0.0) / (day(last_day(CAST(a.monthID || '-01' AS DATE))) * 1440.0) AS availability
FROM active a LEFT JOIN down d ON a.r = d.r AND a.monthID = d.monthID
