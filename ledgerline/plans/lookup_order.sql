-- Order 1 with its counted line count and exact total.
WITH o AS (SELECT DISTINCT * FROM order_headers WHERE order_id = 1),
l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY order_item_id) AS rn
    FROM order_items WHERE order_id = 1) WHERE rn = 1)
SELECT o.order_id, o.department_id, o.assigned_employee_id, o.ordered_at, o.status,
       count(l.order_id) AS item_count, CAST(sum(l.quantity * l.unit_price) AS DECIMAL(35,4)) AS total_amount
FROM o LEFT JOIN l ON l.order_id = o.order_id
GROUP BY ALL
