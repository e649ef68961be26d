-- Per region: regional details total vs order summary total (closed 2024 range), and lines without product.
WITH o AS (SELECT DISTINCT * FROM order_headers),
l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY order_item_id) AS rn
    FROM order_items) WHERE rn = 1),
k AS (
  SELECT r.name AS region_name, l.quantity * l.unit_price AS amount,
         EXISTS (SELECT 1 FROM products p JOIN product_categories pc ON pc.product_category_id = p.product_category_id
                 WHERE p.product_id = l.product_id) AS named
  FROM o JOIN departments d ON d.department_id = o.department_id
  JOIN companies c ON c.company_id = d.company_id
  JOIN regions r ON r.region_id = c.region_id
  JOIN l ON l.order_id = o.order_id
  WHERE o.ordered_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND o.ordered_at <= TIMESTAMPTZ '2024-12-31 00:00:00+00'),
g AS (
  SELECT region_name, coalesce(sum(amount) FILTER (WHERE named), 0) AS details_total,
         coalesce(sum(amount), 0) AS summary_total, count(*) FILTER (WHERE NOT named) AS lines_without_product
  FROM k GROUP BY region_name)
SELECT r.name AS region_name, CAST(coalesce(g.details_total, 0) AS DECIMAL(38,4)) AS details_total,
       CAST(coalesce(g.summary_total, 0) AS DECIMAL(38,4)) AS summary_total,
       CAST(coalesce(g.summary_total, 0) - coalesce(g.details_total, 0) AS DECIMAL(38,4)) AS difference,
       coalesce(g.lines_without_product, 0) AS lines_without_product
FROM (SELECT DISTINCT name FROM regions) r LEFT JOIN g ON g.region_name = r.name
