-- Per department, assigned employee (null = unassigned) and month (whole days of 2024).
WITH o AS (SELECT DISTINCT * FROM order_headers),
l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY order_item_id) AS rn
    FROM order_items) WHERE rn = 1)
SELECT o.department_id, o.assigned_employee_id, strftime(timezone('UTC', o.ordered_at), '%Y-%m') AS month,
       count(DISTINCT o.order_id) AS orders,
       CAST(coalesce(sum(l.quantity * l.unit_price), 0) AS DECIMAL(35,4)) AS sales
FROM o JOIN departments d ON d.department_id = o.department_id
LEFT JOIN l ON l.order_id = o.order_id
WHERE o.ordered_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND o.ordered_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
GROUP BY 1, 2, 3
