-- Distinct ledger rows whose status is not exactly pending, running, completed or failed.
SELECT DISTINCT job_id, seq, status FROM report_jobs
WHERE status IS NULL OR status NOT IN ('pending', 'running', 'completed', 'failed')
