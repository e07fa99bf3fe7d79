-- Delay and cancellations of interrupted flights per month, event kind and MEL category.
WITH legs AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (
      PARTITION BY flightid
      ORDER BY aircraftregistration NULLS FIRST, scheduleddeparture NULLS FIRST, scheduledarrival NULLS FIRST,
               departureairport NULLS FIRST, arrivalairport NULLS FIRST, actualdeparture NULLS FIRST,
               actualarrival NULLS FIRST, cancelled NULLS FIRST, delaycode NULLS FIRST) AS r
    FROM flights WHERE flightid IS NOT NULL) WHERE r = 1
), f AS (
  SELECT flightid, strftime(scheduleddeparture, '%Y-%m') AS monthID, COALESCE(cancelled, FALSE) AS cancelled,
         CASE WHEN delaycode IS NULL THEN 0 ELSE epoch_us(actualdeparture) - epoch_us(scheduleddeparture) END AS late
  FROM legs
), causes AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (
      PARTITION BY maintenanceid
      ORDER BY aircraftregistration NULLS FIRST, airport NULLS FIRST, starttime NULLS FIRST, duration NULLS FIRST,
               kind NULLS FIRST, mel NULLS FIRST) AS r
    FROM maintenanceevents) WHERE r = 1
), links AS (
  SELECT DISTINCT monthID, kind, mel, c.maintenanceid, f.flightid, cancelled, late
  FROM operationinterruption o JOIN f USING (flightid) LEFT JOIN causes c ON o.maintenanceid = c.maintenanceid
), months AS (
  SELECT monthID, CAST(COALESCE(SUM(late), 0) AS DOUBLE) / 60000000.0::DOUBLE AS all_minutes FROM f GROUP BY 1
), ev AS (
  SELECT monthID, kind, mel, COUNT(DISTINCT maintenanceid) AS events FROM links GROUP BY 1, 2, 3
), fl AS (
  SELECT monthID, kind, mel, COUNT(*) AS flights, COUNT(*) FILTER (WHERE cancelled) AS cancelled,
         CAST(COALESCE(SUM(late), 0) AS DOUBLE) / 60000000.0::DOUBLE AS delayed_minutes
  FROM (SELECT DISTINCT monthID, kind, mel, flightid, cancelled, late FROM links) GROUP BY 1, 2, 3
)
SELECT fl.monthID, fl.kind, fl.mel, events, flights, cancelled, delayed_minutes,
       delayed_minutes / NULLIF(all_minutes, 0) AS delay_share
FROM fl JOIN ev ON fl.monthID = ev.monthID AND fl.kind IS NOT DISTINCT FROM ev.kind AND fl.mel IS NOT DISTINCT FROM ev.mel
JOIN months ON months.monthID = fl.monthID
