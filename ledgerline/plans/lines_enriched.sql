-- Every counted line with order time, product, category and exact amount.
WITH o AS (SELECT DISTINCT * FROM order_headers),
l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY order_item_id) AS rn
    FROM order_items) WHERE rn = 1)
SELECT l.order_item_id, l.order_id, l.line_no, o.ordered_at, l.product_id, p.name AS product_name,
       pc.name AS category_name, l.quantity, l.unit_price, p.unit_price AS list_price, p.is_active,
       CAST(l.quantity * l.unit_price AS DECIMAL(25,4)) AS line_amount
FROM l JOIN o ON o.order_id = l.order_id
JOIN products p ON p.product_id = l.product_id
JOIN product_categories pc ON pc.product_category_id = p.product_category_id
