-- Rule BR9: interruptions whose flight is missing or was not delayed.
WITH f AS (
  SELECT flightid, bool_or(delaycode IS NOT NULL) AS delayed FROM flights WHERE flightid IS NOT NULL GROUP BY 1
)
SELECT o.maintenanceid, o.flightid, o.departure,
       CASE WHEN f.flightid IS NULL THEN 'missing_flight' ELSE 'not_delayed' END AS failure
FROM operationinterruption o LEFT JOIN f ON o.flightid = f.flightid
WHERE f.flightid IS NULL OR NOT f.delayed
