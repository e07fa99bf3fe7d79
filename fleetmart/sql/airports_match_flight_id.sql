-- Rule BR17: airports disagree with those encoded in the flight id.
SELECT * FROM flights
WHERE NOT (COALESCE(departureairport = string_split(flightid, '-')[2], FALSE)
       AND COALESCE(arrivalairport = string_split(flightid, '-')[3], FALSE))
