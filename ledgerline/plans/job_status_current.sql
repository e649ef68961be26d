-- Current (highest-seq) ledger row per job and its number of distinct seqs.
WITH r AS (SELECT DISTINCT * FROM report_jobs),
c AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY seq DESC) AS rn,
             count(*) OVER (PARTITION BY job_id) AS n FROM r)
SELECT job_id, request_id, seq, status, recorded_at, result_path, error, n AS status_changes FROM c WHERE rn = 1
