-- The ledger merged by (job_id, seq): one row per distinct key, as delivered.
SELECT DISTINCT job_id, seq, request_id, status, recorded_at, result_path, error FROM report_jobs
