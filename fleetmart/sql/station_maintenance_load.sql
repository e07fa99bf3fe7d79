-- Weekly maintenance events, downtime and based aircraft per airport.
WITH ev AS (
  SELECT DISTINCT * REPLACE (upper(trim(airport)) AS airport, upper(trim(aircraftregistration)) AS aircraftregistration)
  FROM maintenanceevents WHERE airport IS NOT NULL AND aircraftregistration IS NOT NULL
), started AS (
  SELECT airport, CAST(date_trunc('week', starttime) AS DATE) AS week_start, COUNT(*) AS events FROM ev GROUP BY 1, 2
), e AS (
  SELECT airport, aircraftregistration AS r, starttime AS s, starttime + to_seconds(duration) AS e FROM ev WHERE duration > 0
), pieces AS (
  SELECT airport, r, CAST(w AS DATE) AS week_start, GREATEST(s, w) AS ps, LEAST(e, w + INTERVAL 7 DAY) AS pe
  FROM e, generate_series(date_trunc('week', s)::TIMESTAMP, date_trunc('week', e - INTERVAL 1 MICROSECOND)::TIMESTAMP, INTERVAL 7 DAY) AS g(w)
), g AS (SELECT airport, r, week_start, ps, MAX(pe) AS me FROM pieces GROUP BY ALL),
p AS (SELECT *, MAX(me) OVER (PARTITION BY airport, r, week_start ORDER BY ps ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM g),
down AS (
  SELECT airport, week_start, CAST(SUM(GREATEST(epoch_us(me) - epoch_us(GREATEST(ps, COALESCE(reach, ps))), 0)) AS DOUBLE) / 60000000.0::DOUBLE AS downtime_minutes
  FROM p GROUP BY 1, 2
), load AS (
  SELECT airport, week_start, COALESCE(events, 0) AS events, COALESCE(downtime_minutes, 0.0::DOUBLE) AS downtime_minutes
  FROM started FULL JOIN down USING (airport, week_start)
), arrivals AS (
  SELECT upper(trim(aircraftregistration)) AS r, upper(trim(arrivalairport)) AS airport, scheduledarrival AS t
  FROM flights WHERE cancelled IS NOT TRUE AND aircraftregistration IS NOT NULL AND arrivalairport IS NOT NULL
), placed AS (
  SELECT week_start, r, airport, ROW_NUMBER() OVER (PARTITION BY week_start, r ORDER BY t DESC, airport) AS place
  FROM (SELECT DISTINCT week_start FROM load) JOIN arrivals ON t < week_start + INTERVAL 7 DAY
), based AS (SELECT airport, week_start, COUNT(*) AS based_aircraft FROM placed WHERE place = 1 GROUP BY 1, 2)
SELECT l.airport, l.week_start, l.events, l.downtime_minutes, COALESCE(b.based_aircraft, 0) AS based_aircraft,
       l.downtime_minutes / b.based_aircraft AS minutes_per_aircraft
FROM load l LEFT JOIN based b ON l.airport = b.airport AND l.week_start = b.week_start
