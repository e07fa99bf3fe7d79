-- Rule BR12: flight id missing or not in the expected format.
SELECT * FROM flights
WHERE flightid IS NULL
   OR NOT regexp_full_match(flightid, '[0-9]{6}-[A-Z]{3}-[A-Z]{3}-[0-9]{4}-[A-Z]{2}-[A-Z]{3}')
