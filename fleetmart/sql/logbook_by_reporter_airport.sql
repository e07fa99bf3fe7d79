-- Monthly logbook activity per reporters' home airport.
SELECT COALESCE(p.airport, 'UNK') AS airport, strftime(t.reportingdate, '%Y-%m') AS monthID,
       CAST(COUNT(*) AS BIGINT) AS reports, CAST(COUNT(DISTINCT t.reporteurid) AS BIGINT) AS reporters
FROM technicallogbookorders t LEFT JOIN personnel_lookup p ON t.reporteurid = p.reporteurid
WHERE t.reportingdate IS NOT NULL
GROUP BY 1, 2
