-- Reporters with no personnel line or a line without airport.
WITH c AS (SELECT DISTINCT reporteurclass, reporteurid FROM technicallogbookorders)
SELECT DISTINCT c.reporteurid
FROM c LEFT JOIN personnel_lookup p ON c.reporteurid IS NOT DISTINCT FROM p.reporteurid
WHERE p.reporteurid IS NULL OR p.airport IS NULL
