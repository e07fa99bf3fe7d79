-- Per flight: latest maintenance end by its departure and hours flown since.
WITH legs AS (
  SELECT flightid, aircraftregistration, scheduleddeparture,
         COALESCE(epoch_us(actualarrival) - epoch_us(actualdeparture), 0) AS us
  FROM flights WHERE aircraftregistration IS NOT NULL
), ends AS (
  SELECT aircraftregistration, starttime + to_seconds(duration) AS e
  FROM maintenanceevents WHERE aircraftregistration IS NOT NULL AND duration IS NOT NULL
), lm AS (
  SELECT l.*, (SELECT MAX(e) FROM ends WHERE ends.aircraftregistration = l.aircraftregistration AND ends.e <= l.scheduleddeparture) AS last_end
  FROM legs l
)
SELECT flightid, aircraftregistration, scheduleddeparture, last_end AS last_maintenance_end,
       CASE WHEN last_end IS NULL THEN NULL ELSE
         CAST(COALESCE((SELECT SUM(l2.us) FROM legs l2 WHERE l2.aircraftregistration = lm.aircraftregistration
                        AND l2.scheduleddeparture >= lm.last_end AND l2.scheduleddeparture < lm.scheduleddeparture), 0) AS DOUBLE)
         / 3600000000.0::DOUBLE END AS hours_since
FROM lm
