-- Work orders pointing at a missing work package.
SELECT workorderid, workpackage, kind FROM workorders w
WHERE workpackage IS NOT NULL AND NOT EXISTS (SELECT 1 FROM workpackages p WHERE p.workpackageid = w.workpackage)
