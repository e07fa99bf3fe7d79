-- Per aircraft and start day: counts of scheduled and unscheduled events.
SELECT aircraftregistration AS aircraftID,
       CAST(starttime AS DATE) AS timeID,
       CAST(COUNT(*) FILTER (WHERE kind IN ('Maintenance', 'Revision')) AS BIGINT) AS scheduledOutOfService,
       CAST(COUNT(*) FILTER (WHERE kind IN ('Delay', 'AircraftOnGround', 'Safety')) AS BIGINT) AS unScheduledOutOfService
FROM maintenanceevents
WHERE aircraftregistration IS NOT NULL
GROUP BY 1, 2
