-- Fewest legs between connected airport pairs.
WITH RECURSIVE e AS (
  SELECT DISTINCT departureairport AS s, arrivalairport AS d FROM flights
  WHERE departureairport IS NOT NULL AND arrivalairport IS NOT NULL AND departureairport <> arrivalairport
    AND cancelled IS NOT TRUE
), n AS (SELECT COUNT(*) AS c FROM (SELECT s FROM e UNION SELECT d FROM e)),
p(o, d, h) AS (
  SELECT s, d, 1 FROM e
  UNION SELECT p.o, e.d, p.h + 1 FROM p JOIN e ON p.d = e.s WHERE p.h < (SELECT c FROM n)
)
SELECT o AS origin, d AS destination, CAST(MIN(h) AS INTEGER) AS hops FROM p WHERE o <> d GROUP BY 1, 2
