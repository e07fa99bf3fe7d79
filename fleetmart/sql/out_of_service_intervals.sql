-- Maintenance events merged into continuous out-of-service periods per aircraft.
WITH e AS (
  SELECT aircraftregistration AS r, starttime AS s, starttime + to_seconds(duration) AS e
  FROM maintenanceevents WHERE aircraftregistration IS NOT NULL AND duration > 0
), g AS (SELECT r, s, MAX(e) AS me, COUNT(*) AS n FROM e GROUP BY r, s),
p AS (SELECT *, MAX(me) OVER (PARTITION BY r ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM g),
k AS (SELECT *, SUM(CASE WHEN reach IS NULL OR s > reach THEN 1 ELSE 0 END)
                  OVER (PARTITION BY r ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pid FROM p)
SELECT r AS aircraftregistration, MIN(s) AS start_time, MAX(me) AS end_time, CAST(SUM(n) AS BIGINT) AS events
FROM k GROUP BY r, pid
