-- Reporters filing under two or more classes.
SELECT reporteurid, list_sort(list(DISTINCT reporteurclass)) AS classes, CAST(COUNT(*) AS BIGINT) AS rows
FROM technicallogbookorders
WHERE reporteurid IS NOT NULL AND reporteurclass IS NOT NULL
GROUP BY reporteurid
HAVING COUNT(DISTINCT reporteurclass) >= 2
