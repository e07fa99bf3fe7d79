-- One row per maintenance id: the first by the other columns in table order.
SELECT maintenanceid, aircraftregistration, airport, starttime, duration, kind, mel
FROM (
  SELECT *, ROW_NUMBER() OVER (
      PARTITION BY maintenanceid
      ORDER BY aircraftregistration NULLS FIRST, airport NULLS FIRST, starttime NULLS FIRST,
               duration NULLS FIRST, kind NULLS FIRST, mel NULLS FIRST) AS r
  FROM maintenanceevents)
WHERE r = 1
