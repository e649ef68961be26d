-- Exact total of line amounts and of quantities per order; null when no value.
WITH o AS (SELECT DISTINCT order_id FROM order_headers),
l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY order_item_id) AS rn
    FROM order_items) WHERE rn = 1)
SELECT o.order_id, CAST(sum(l.quantity * l.unit_price) AS DECIMAL(35,4)) AS total_amount,
       CAST(sum(l.quantity) AS DECIMAL(22,2)) AS total_quantity
FROM o LEFT JOIN l ON l.order_id = o.order_id
GROUP BY o.order_id
