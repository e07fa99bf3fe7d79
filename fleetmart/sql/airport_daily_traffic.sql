-- Departures and arrivals per airport and day, cancelled legs excluded.
WITH flown AS (SELECT * FROM flights WHERE cancelled IS NOT TRUE),
d AS (SELECT departureairport AS airport, CAST(scheduleddeparture AS DATE) AS day, COUNT(*) AS n
      FROM flown WHERE departureairport IS NOT NULL GROUP BY 1, 2),
a AS (SELECT arrivalairport AS airport, CAST(scheduledarrival AS DATE) AS day, COUNT(*) AS n
      FROM flown WHERE arrivalairport IS NOT NULL GROUP BY 1, 2)
SELECT COALESCE(d.airport, a.airport) AS airport, COALESCE(d.day, a.day) AS day,
       CAST(COALESCE(d.n, 0) AS BIGINT) AS departures, CAST(COALESCE(a.n, 0) AS BIGINT) AS arrivals
FROM d FULL JOIN a ON d.airport = a.airport AND d.day = a.day
