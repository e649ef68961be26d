-- Per company and month over all time: orders and sales.
WITH o AS (SELECT DISTINCT * FROM order_headers),
l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY order_item_id) AS rn
    FROM order_items) WHERE rn = 1)
SELECT d.company_id, strftime(timezone('UTC', o.ordered_at), '%Y-%m') AS month, count(DISTINCT o.order_id) AS orders,
       CAST(coalesce(sum(l.quantity * l.unit_price), 0) AS DECIMAL(35,4)) AS sales
FROM o JOIN departments d ON d.department_id = o.department_id
JOIN companies c ON c.company_id = d.company_id
LEFT JOIN l ON l.order_id = o.order_id
GROUP BY 1, 2
