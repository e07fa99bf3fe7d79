-- Rule BR8: departures aligned with the ddMMyy date at the start of the flight id.
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(substr(flightid, 1, 6), '[0-9]{6}') THEN
           CAST(try_strptime(
             printf('%04d-%s-%s',
                    CASE WHEN CAST(substr(flightid, 5, 2) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END + CAST(substr(flightid, 5, 2) AS INTEGER),
                    substr(flightid, 3, 2), substr(flightid, 1, 2)),
             '%Y-%m-%d') AS DATE) END AS encoded
  FROM operationinterruption
)
SELECT maintenanceid, flightid,
       CASE WHEN encoded IS NOT NULL AND (departure IS NULL OR CAST(departure AS DATE) <> encoded)
            THEN CAST(encoded AS TIMESTAMP) ELSE departure END AS departure,
       CASE WHEN encoded IS NULL THEN 'unparsable'
            WHEN departure IS NOT NULL AND CAST(departure AS DATE) = encoded THEN 'ok'
            ELSE 'repaired' END AS date_status
FROM p
