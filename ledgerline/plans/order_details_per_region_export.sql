-- Regional details for every region, 2024 closed range, region name first.
WITH o AS (SELECT DISTINCT * FROM order_headers),
l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY order_item_id) AS rn
    FROM order_items) WHERE rn = 1)
SELECT r.name AS region_name, c.name AS company_name, d.name AS department_name, pc.name AS category_name,
       o.ordered_at, p.name AS product_name, l.quantity, l.unit_price,
       CAST(l.quantity * l.unit_price AS DECIMAL(25,4)) AS line_amount
FROM l JOIN o ON o.order_id = l.order_id
JOIN departments d ON d.department_id = o.department_id
JOIN companies c ON c.company_id = d.company_id
JOIN regions r ON r.region_id = c.region_id
JOIN products p ON p.product_id = l.product_id
JOIN product_categories pc ON pc.product_category_id = p.product_category_id
WHERE o.ordered_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND o.ordered_at <= TIMESTAMPTZ '2024-12-31 00:00:00+00'
