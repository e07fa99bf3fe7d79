-- The ten most active reporters per month, ties kept.
WITH c AS (
  SELECT strftime(reportingdate, '%Y-%m') AS monthID, reporteurid, COUNT(*) AS reports
  FROM technicallogbookorders WHERE reporteurid IS NOT NULL AND reportingdate IS NOT NULL GROUP BY 1, 2
), r AS (SELECT *, RANK() OVER (PARTITION BY monthID ORDER BY reports DESC) AS rank FROM c)
SELECT monthID, reporteurid, CAST(reports AS BIGINT) AS reports, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
