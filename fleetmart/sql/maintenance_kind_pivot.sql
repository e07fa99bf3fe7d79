-- Monthly maintenance events per aircraft, one column per kind.
SELECT aircraftregistration, strftime(starttime, '%Y-%m') AS monthID,
       CAST(COUNT(*) FILTER (WHERE kind = 'Maintenance') AS BIGINT) AS maintenance,
       CAST(COUNT(*) FILTER (WHERE kind = 'Revision') AS BIGINT) AS revision,
       CAST(COUNT(*) FILTER (WHERE kind = 'Delay') AS BIGINT) AS delay,
       CAST(COUNT(*) FILTER (WHERE kind = 'AircraftOnGround') AS BIGINT) AS aircraft_on_ground,
       CAST(COUNT(*) FILTER (WHERE kind = 'Safety') AS BIGINT) AS safety,
       CAST(COUNT(*) FILTER (WHERE kind IS NULL OR kind NOT IN ('Maintenance', 'Revision', 'Delay', 'AircraftOnGround', 'Safety')) AS BIGINT) AS other
FROM maintenanceevents WHERE aircraftregistration IS NOT NULL
GROUP BY 1, 2
