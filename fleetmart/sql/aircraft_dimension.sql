-- Registrations of flights and logbook, one row per matching lookup line.
WITH c AS (
  SELECT aircraftregistration AS ID FROM flights
  UNION SELECT aircraftregistration FROM technicallogbookorders
)
SELECT c.ID, COALESCE(l.aircraft_model, 'UNK') AS model, COALESCE(l.manufacturer, 'UNK') AS manufacturer
FROM c LEFT JOIN aircraft_lookup l ON c.ID IS NOT DISTINCT FROM l.aircraft_reg_code
