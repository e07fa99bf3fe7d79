-- Rule BR5: reporter class missing or not PIREP or MAREP.
SELECT * FROM technicallogbookorders
WHERE reporteurclass IS NULL OR reporteurclass NOT IN ('PIREP', 'MAREP')
