-- Logbook orders open at each month's end per aircraft, by comparing every order with every month.
WITH orders AS (
  SELECT workorderid, aircraftregistration, MIN(reportingdate) AS reported
  FROM technicallogbookorders WHERE aircraftregistration IS NOT NULL AND reportingdate IS NOT NULL GROUP BY 1, 2
), closed AS (
  SELECT workorderid, aircraftregistration, MIN(executiondate) AS closed FROM workorders GROUP BY 1, 2
), months AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end
  FROM generate_series((SELECT date_trunc('month', MIN(reported)) FROM orders)::TIMESTAMP,
                       (SELECT MAX(reported) FROM orders)::TIMESTAMP, INTERVAL 1 MONTH) AS g(m)
)
SELECT o.aircraftregistration, strftime(month_end, '%Y-%m') AS monthID, COUNT(*) AS open_orders,
       CAST(SUM(month_end - reported) AS DOUBLE) / COUNT(*) AS mean_age_days, CAST(MAX(month_end - reported) AS INTEGER) AS oldest_age_days
FROM orders o LEFT JOIN closed c ON o.workorderid = c.workorderid AND o.aircraftregistration = c.aircraftregistration
JOIN months ON reported <= month_end AND (closed IS NULL OR closed > month_end)
GROUP BY 1, 2
