-- The whole-days summary returned by the SQL table function for 2024-01-01..2024-12-31.
-- '' for no employee and 0 for no priced line.
WITH o AS (SELECT DISTINCT * FROM order_headers),
l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY order_item_id) AS rn
    FROM order_items) WHERE rn = 1),
s AS (
  SELECT order_id, count(*) AS item_count, sum(quantity * unit_price) AS total_amount
  FROM l GROUP BY order_id)
SELECT o.order_id, strftime(timezone('UTC', o.ordered_at), '%Y-%m-%d') AS ordered_date, o.status,
       r.name AS region_name, c.name AS company_name, d.name AS department_name,
       coalesce(e.name, '') AS employee_name, coalesce(s.item_count, 0) AS item_count,
       CAST(coalesce(s.total_amount, 0) AS DECIMAL(35,4)) AS total_amount
FROM o
JOIN departments d ON d.department_id = o.department_id
JOIN companies c ON c.company_id = d.company_id
JOIN regions r ON r.region_id = c.region_id
LEFT JOIN employees e ON e.employee_id = o.assigned_employee_id
LEFT JOIN s ON s.order_id = o.order_id
WHERE o.ordered_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND o.ordered_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
ORDER BY o.ordered_at, o.order_id
