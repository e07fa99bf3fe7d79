-- Surplus rows per identifier that must be unique (nulls count as one value).
SELECT 'workpackages' AS table_name, 'workpackageid' AS key_column, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT(DISTINCT workpackageid) - MAX(CASE WHEN workpackageid IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS surplus_rows
FROM workpackages
UNION ALL
SELECT 'workorders', 'workorderid', COUNT(*),
       COUNT(*) - COUNT(DISTINCT workorderid) - MAX(CASE WHEN workorderid IS NULL THEN 1 ELSE 0 END) FROM workorders
UNION ALL
SELECT 'maintenanceevents', 'maintenanceid', COUNT(*),
       COUNT(*) - COUNT(DISTINCT maintenanceid) - MAX(CASE WHEN maintenanceid IS NULL THEN 1 ELSE 0 END) FROM maintenanceevents
UNION ALL
SELECT 'attachments', 'file', COUNT(*),
       COUNT(*) - COUNT(DISTINCT file) - MAX(CASE WHEN file IS NULL THEN 1 ELSE 0 END) FROM attachments
UNION ALL
SELECT 'flights', 'flightid', COUNT(*),
       COUNT(*) - COUNT(DISTINCT flightid) - MAX(CASE WHEN flightid IS NULL THEN 1 ELSE 0 END) FROM flights
