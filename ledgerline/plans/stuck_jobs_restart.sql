-- Jobs currently pending or running since at least an hour before 2026-01-01 00:00 UTC.
WITH r AS (SELECT DISTINCT * FROM report_jobs),
c AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY seq DESC) AS rn FROM r)
SELECT job_id, request_id, status, recorded_at AS since, seq + 1 AS next_seq
FROM c WHERE rn = 1 AND status IN ('pending', 'running')
  AND recorded_at <= TIMESTAMPTZ '2025-12-31 23:00:00+00'
