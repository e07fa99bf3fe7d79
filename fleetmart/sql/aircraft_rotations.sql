-- Rotations: flown legs split where the ground time after the latest arrival exceeds eight hours.
WITH legs AS (
  SELECT aircraftregistration, scheduleddeparture AS d, scheduledarrival AS a
  FROM flights WHERE aircraftregistration IS NOT NULL AND cancelled IS NOT TRUE
), g AS (
  SELECT aircraftregistration, d, MAX(a) AS ma, COUNT(*) AS n FROM legs GROUP BY 1, 2
), p AS (
  SELECT *, MAX(ma) OVER (PARTITION BY aircraftregistration ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM g
), k AS (
  SELECT *, SUM(CASE WHEN reach IS NULL OR d > reach + INTERVAL 8 HOUR THEN 1 ELSE 0 END)
              OVER (PARTITION BY aircraftregistration ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rid
  FROM p
)
SELECT aircraftregistration, MIN(d) AS rotation_start, MAX(ma) AS rotation_end, CAST(SUM(n) AS BIGINT) AS legs
FROM k GROUP BY aircraftregistration, rid
