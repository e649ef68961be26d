-- Per product category and month (whole days of 2024): counted lines, quantity, sales.
WITH o AS (SELECT DISTINCT * FROM order_headers),
l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY order_item_id) AS rn
    FROM order_items) WHERE rn = 1)
SELECT pc.name AS category_name, strftime(timezone('UTC', o.ordered_at), '%Y-%m') AS month,
       count(*) AS lines, CAST(sum(l.quantity) AS DECIMAL(22,2)) AS quantity,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(35,4)) AS sales
FROM l JOIN o ON o.order_id = l.order_id
JOIN products p ON p.product_id = l.product_id
JOIN product_categories pc ON pc.product_category_id = p.product_category_id
WHERE o.ordered_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND o.ordered_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
GROUP BY 1, 2
