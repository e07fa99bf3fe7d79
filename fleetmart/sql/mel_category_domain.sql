-- Rule BR6: MEL category present but not A, B, C or D.
SELECT * FROM maintenanceevents WHERE mel IS NOT NULL AND mel NOT IN ('A', 'B', 'C', 'D')
