-- Per product: priced counted lines, how many depart from the list price, and by how much.
WITH l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY order_item_id) AS rn
    FROM order_items) WHERE rn = 1)
SELECT p.product_id, count(*) AS lines,
       count(*) FILTER (WHERE l.unit_price <> p.unit_price) AS deviating_lines,
       CAST(min(l.unit_price - p.unit_price) AS DECIMAL(13,2)) AS min_diff,
       CAST(max(l.unit_price - p.unit_price) AS DECIMAL(13,2)) AS max_diff,
       CAST(coalesce(sum((l.unit_price - p.unit_price) * l.quantity), 0) AS DECIMAL(38,4)) AS revenue_gap
FROM l JOIN products p ON p.product_id = l.product_id
WHERE l.unit_price IS NOT NULL
GROUP BY p.product_id
