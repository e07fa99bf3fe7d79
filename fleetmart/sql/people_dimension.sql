-- Reporter and class pairs with home airport and role.
WITH c AS (SELECT DISTINCT reporteurclass, reporteurid FROM technicallogbookorders)
SELECT c.reporteurid AS ID, COALESCE(p.airport, 'UNK') AS airport,
       CASE c.reporteurclass WHEN 'MAREP' THEN 'M' WHEN 'PIREP' THEN 'P' END AS role
FROM c LEFT JOIN personnel_lookup p ON c.reporteurid IS NOT DISTINCT FROM p.reporteurid
