-- Rule BR10: durations outside the limits of their kind.
SELECT *, CASE
    WHEN kind = 'Maintenance' AND duration > 86400 THEN 'BR10a'
    WHEN kind = 'Delay' AND duration > 3600 THEN 'BR10b'
    WHEN kind = 'AircraftOnGround' AND (duration < 3600 OR duration > 86400) THEN 'BR10c'
    WHEN kind = 'Revision' AND (duration < 86400 OR duration > 2678400) THEN 'BR10d' END AS rule
FROM maintenanceevents
WHERE (kind = 'Maintenance' AND duration > 86400)
   OR (kind = 'Delay' AND duration > 3600)
   OR (kind = 'AircraftOnGround' AND (duration < 3600 OR duration > 86400))
   OR (kind = 'Revision' AND (duration < 86400 OR duration > 2678400))
