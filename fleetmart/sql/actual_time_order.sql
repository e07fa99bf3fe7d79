-- Rule BR18: recorded arrival at or before recorded departure.
SELECT * FROM flights WHERE actualarrival <= actualdeparture
