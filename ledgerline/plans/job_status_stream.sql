-- Each job's highest-seq ledger row.
SELECT job_id, seq, status, recorded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY seq DESC) AS rn FROM (SELECT DISTINCT * FROM report_jobs))
WHERE rn = 1
