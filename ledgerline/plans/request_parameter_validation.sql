-- Requests with strictly parsed dates, the exactly named region, and the first rule broken.
WITH v AS (
  SELECT q.request_id, q.report, q.start_day, q.end_day,
         CASE WHEN q.report = 'order_details_by_region' THEN r.region_id END AS region_id,
         CASE WHEN q.start_day IS NULL THEN 'bad_start'
              WHEN q.end_day IS NULL THEN 'bad_end'
              WHEN q.end_day < q.start_day THEN 'reversed'
              WHEN q.report = 'order_details_by_region' AND r.region_id IS NULL THEN 'unknown_region' END AS reason
  FROM (
    SELECT request_id, report, region,
           CASE WHEN regexp_full_match(trim(start_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(trim(start_date, ' '), '%Y-%m-%d') AS DATE) END AS start_day,
           CASE WHEN regexp_full_match(trim(end_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(trim(end_date, ' '), '%Y-%m-%d') AS DATE) END AS end_day
    FROM report_requests) q
  LEFT JOIN regions r ON q.report = 'order_details_by_region' AND r.name = trim(q.region, ' '))
SELECT request_id, report, start_day, end_day, region_id, reason IS NULL AS valid, reason FROM v
