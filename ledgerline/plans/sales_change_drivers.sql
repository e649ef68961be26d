-- Per company: sales of 2024 and 2025, and the parts that new products, dropped products, volume and price have in the change.
WITH
orders AS (SELECT DISTINCT order_id, department_id, year(ordered_at) AS y FROM order_headers WHERE year(ordered_at) IN (2024, 2025)),
lines AS (
  SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY order_item_id) = 1),
sold AS (
  SELECT d.company_id, l.product_id, o.y, sum(l.quantity) AS q, sum(l.quantity * l.unit_price) AS s
  FROM lines l JOIN orders o USING (order_id) JOIN departments d USING (department_id)
  WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL GROUP BY ALL),
paired AS (
  SELECT company_id, product_id, a.s AS s0, b.s AS s1, a.q AS q0, b.q AS q1
  FROM (FROM sold WHERE y = 2024) a FULL JOIN (FROM sold WHERE y = 2025) b USING (company_id, product_id)),
effects AS (
  SELECT *, CASE WHEN s0 IS NULL OR s1 IS NULL OR q0 = 0 THEN 0.0
    ELSE (q1::DOUBLE - q0::DOUBLE) * s0::DOUBLE / q0::DOUBLE END AS volume FROM paired)
SELECT company_id,
  coalesce(sum(s0), 0)::DECIMAL(38, 4) AS sales_before,
  coalesce(sum(s1), 0)::DECIMAL(38, 4) AS sales_after,
  coalesce(sum(s1) FILTER (s0 IS NULL), 0)::DECIMAL(38, 4) AS new_products,
  coalesce(-sum(s0) FILTER (s1 IS NULL), 0)::DECIMAL(38, 4) AS dropped_products,
  sum(volume)::DOUBLE AS volume_effect,
  sum(CASE WHEN s0 IS NULL OR s1 IS NULL THEN 0.0 ELSE (s1 - s0)::DOUBLE - volume END)::DOUBLE AS price_effect
FROM effects GROUP BY company_id
