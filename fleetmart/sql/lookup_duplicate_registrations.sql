-- Registrations on two or more aircraft lookup lines.
SELECT aircraft_reg_code, CAST(COUNT(*) AS BIGINT) AS lines,
       COALESCE(list_sort(list(DISTINCT aircraft_model) FILTER (WHERE aircraft_model IS NOT NULL)), []) AS models
FROM aircraft_lookup
GROUP BY aircraft_reg_code
HAVING COUNT(*) >= 2
