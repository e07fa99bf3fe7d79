-- Slots overlapping any other slot of the same aircraft, every pair counted.
WITH t AS (
  SELECT DISTINCT aircraftregistration, flightid, scheduleddeparture, scheduledarrival
  FROM flights WHERE aircraftregistration IS NOT NULL
), ne AS (SELECT * FROM t WHERE scheduledarrival > scheduleddeparture)
SELECT a.aircraftregistration, a.flightid, a.scheduleddeparture, a.scheduledarrival, CAST(COUNT(*) AS BIGINT) AS overlaps
FROM ne a JOIN ne b
  ON a.aircraftregistration = b.aircraftregistration
 AND b.scheduleddeparture < a.scheduledarrival AND a.scheduleddeparture < b.scheduledarrival
WHERE NOT (a.flightid IS NOT DISTINCT FROM b.flightid AND a.scheduleddeparture = b.scheduleddeparture
           AND a.scheduledarrival = b.scheduledarrival)
GROUP BY 1, 2, 3, 4
