-- Rule BR7: maintenance event without airport.
SELECT * FROM maintenanceevents WHERE airport IS NULL
