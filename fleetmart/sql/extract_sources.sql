-- Rows staged per source table: all of them, unchanged.
SELECT 'flights' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM flights
UNION ALL SELECT 'slots', COUNT(*) FROM slots
UNION ALL SELECT 'maintenanceevents', COUNT(*) FROM maintenanceevents
UNION ALL SELECT 'operationinterruption', COUNT(*) FROM operationinterruption
UNION ALL SELECT 'technicallogbookorders', COUNT(*) FROM technicallogbookorders
UNION ALL SELECT 'workorders', COUNT(*) FROM workorders
UNION ALL SELECT 'workpackages', COUNT(*) FROM workpackages
UNION ALL SELECT 'attachments', COUNT(*) FROM attachments
UNION ALL SELECT 'aircraft_lookup', COUNT(*) FROM aircraft_lookup
UNION ALL SELECT 'personnel_lookup', COUNT(*) FROM personnel_lookup
