-- Slot triples without a flight and flight triples without a slot.
WITH s AS (SELECT DISTINCT aircraftregistration, scheduleddeparture, scheduledarrival FROM slots),
     f AS (SELECT DISTINCT aircraftregistration, scheduleddeparture, scheduledarrival FROM flights)
SELECT *, 'slot_only' AS side FROM s
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.aircraftregistration IS NOT DISTINCT FROM s.aircraftregistration
                  AND f.scheduleddeparture = s.scheduleddeparture AND f.scheduledarrival = s.scheduledarrival)
UNION ALL
SELECT *, 'flight_only' FROM f
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.aircraftregistration IS NOT DISTINCT FROM f.aircraftregistration
                  AND s.scheduleddeparture = f.scheduleddeparture AND s.scheduledarrival = f.scheduledarrival)
