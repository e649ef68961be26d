-- Per report and month of a job's first row: outcome counts and completed run times.
WITH r AS (SELECT DISTINCT * FROM report_jobs),
j AS (
  SELECT job_id,
         arg_max(status, seq) AS status,
         arg_max(recorded_at, seq) AS last_at,
         arg_max(request_id, seq) AS request_id,
         arg_min(recorded_at, seq) AS first_at,
         arg_min(recorded_at, seq) FILTER (WHERE status = 'running') AS running_at
  FROM r GROUP BY job_id),
k AS (
  SELECT q.report, strftime(timezone('UTC', j.first_at), '%Y-%m') AS month, j.status,
         CASE WHEN j.status = 'completed' AND j.running_at IS NOT NULL
              THEN (epoch_us(j.last_at) - epoch_us(j.running_at)) / 1000000.0 END AS run_seconds
  FROM j LEFT JOIN report_requests q ON q.request_id = j.request_id)
SELECT report, month, count(*) AS jobs,
       count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status NOT IN ('completed', 'failed')) AS other,
       avg(run_seconds) AS avg_run_seconds, max(run_seconds) AS max_run_seconds
FROM k GROUP BY report, month
