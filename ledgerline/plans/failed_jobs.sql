-- Jobs whose current status is exactly 'failed', with the report of their request.
WITH r AS (SELECT DISTINCT * FROM report_jobs),
c AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY seq DESC) AS rn FROM r)
SELECT c.job_id, c.request_id, q.report, c.recorded_at AS failed_at, c.error
FROM c LEFT JOIN report_requests q ON q.request_id = c.request_id
WHERE c.rn = 1 AND c.status = 'failed'
