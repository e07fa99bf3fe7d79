-- After all increments the staged flights equal the source, repeats included.
SELECT * FROM flights
