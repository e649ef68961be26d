-- Counted lines per order (0 when none) and lines lacking quantity or price.
WITH o AS (SELECT DISTINCT order_id FROM order_headers),
l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY order_item_id) AS rn
    FROM order_items) WHERE rn = 1)
SELECT o.order_id, count(l.order_id) AS item_count,
       count(l.order_id) FILTER (WHERE l.quantity IS NULL OR l.unit_price IS NULL) AS null_amount_lines
FROM o LEFT JOIN l ON l.order_id = o.order_id
GROUP BY o.order_id
