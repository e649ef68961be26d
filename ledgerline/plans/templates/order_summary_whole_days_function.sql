-- The whole-days order summary as a table function of two typed dates.
CREATE OR REPLACE TEMPORARY FUNCTION order_summary_whole_days(start_date DATE, end_date DATE)
RETURNS TABLE (
  order_id BIGINT, ordered_date STRING, status STRING, region_name STRING, company_name STRING,
  department_name STRING, employee_name STRING, item_count BIGINT, total_amount DECIMAL(35,4))
RETURN
SELECT o.order_id, date_format(o.ordered_at, 'yyyy-MM-dd') AS ordered_date, o.status,
       r.name AS region_name, c.name AS company_name, d.name AS department_name,
       coalesce(e.name, '') AS employee_name, coalesce(s.item_count, 0) AS item_count,
       CAST(coalesce(s.total_amount, 0) AS DECIMAL(35,4)) AS total_amount
FROM counted_orders o
JOIN departments d ON d.department_id = o.department_id
JOIN companies c ON c.company_id = d.company_id
JOIN regions r ON r.region_id = c.region_id
LEFT JOIN employees e ON e.employee_id = o.assigned_employee_id
LEFT JOIN order_line_stats s ON s.order_id = o.order_id
WHERE o.ordered_at >= CAST(start_date AS TIMESTAMP)
  AND o.ordered_at < CAST(date_add(end_date, 1) AS TIMESTAMP)
