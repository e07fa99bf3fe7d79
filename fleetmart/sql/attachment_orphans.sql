-- Attachments belonging to no known maintenance event.
SELECT file, event FROM attachments a
WHERE event IS NULL OR NOT EXISTS (SELECT 1 FROM maintenanceevents m WHERE m.maintenanceid = a.event)
