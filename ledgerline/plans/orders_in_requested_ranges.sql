-- Per valid order-summary request: orders, counted lines and total in its closed range.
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
  LEFT JOIN regions r ON q.report = 'order_details_by_region' AND r.name = trim(q.region, ' ')),
o AS (SELECT DISTINCT order_id, ordered_at FROM order_headers),
l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY order_item_id) AS rn
    FROM order_items) WHERE rn = 1),
s AS (SELECT order_id, count(*) AS n, sum(quantity * unit_price) AS total FROM l GROUP BY order_id)
SELECT v.request_id, count(o.order_id) AS orders, CAST(coalesce(sum(coalesce(s.n, 0)), 0) AS BIGINT) AS lines,
       CAST(sum(s.total) AS DECIMAL(38,4)) AS total
FROM v
LEFT JOIN o ON o.ordered_at >= CAST(v.start_day AS TIMESTAMP) AT TIME ZONE 'UTC'
           AND o.ordered_at <= CAST(v.end_day AS TIMESTAMP) AT TIME ZONE 'UTC'
LEFT JOIN s ON s.order_id = o.order_id
WHERE v.reason IS NULL AND v.report = 'order_summary'
GROUP BY v.request_id
