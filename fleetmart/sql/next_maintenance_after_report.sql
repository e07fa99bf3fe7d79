-- Per logbook report: the aircraft's first maintenance event from the report date on.
WITH r AS (
  SELECT workorderid, aircraftregistration, reportingdate FROM technicallogbookorders
  WHERE aircraftregistration IS NOT NULL AND reportingdate IS NOT NULL
)
SELECT r.workorderid, r.aircraftregistration, r.reportingdate, n.maintenanceid, n.starttime,
       CAST(datediff('day', r.reportingdate, CAST(n.starttime AS DATE)) AS INTEGER) AS days_until
FROM r LEFT JOIN LATERAL (
  SELECT maintenanceid, starttime FROM maintenanceevents e
  WHERE e.aircraftregistration = r.aircraftregistration AND e.starttime >= CAST(r.reportingdate AS TIMESTAMP)
  ORDER BY starttime, maintenanceid LIMIT 1) n ON TRUE
