-- Airports with the smallest airport of their connected part of the network.
WITH RECURSIVE e AS (
  SELECT departureairport AS a, arrivalairport AS b FROM flights WHERE departureairport IS NOT NULL AND arrivalairport IS NOT NULL
  UNION SELECT arrivalairport, departureairport FROM flights WHERE departureairport IS NOT NULL AND arrivalairport IS NOT NULL
), r(n, m) AS (
  SELECT a, a FROM e
  UNION SELECT r.n, e.b FROM r JOIN e ON r.m = e.a
)
SELECT n AS airport, MIN(m) AS component FROM r GROUP BY n
