-- Registrations with no lookup line or a lookup line without manufacturer.
WITH c AS (
  SELECT aircraftregistration AS ID FROM flights
  UNION SELECT aircraftregistration FROM technicallogbookorders
)
SELECT DISTINCT c.ID
FROM c LEFT JOIN aircraft_lookup l ON c.ID IS NOT DISTINCT FROM l.aircraft_reg_code
WHERE l.aircraft_reg_code IS NULL OR l.manufacturer IS NULL
