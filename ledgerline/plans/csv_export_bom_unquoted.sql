-- Lines of the BOM text export of monthly sales: fields joined by commas, never quoted.
WITH o AS (SELECT DISTINCT * FROM order_headers),
l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY order_item_id) AS rn
    FROM order_items) WHERE rn = 1),
m AS (
  SELECT strftime(timezone('UTC', o.ordered_at), '%Y-%m') AS month, c.name AS company_name,
         CAST(coalesce(sum(l.quantity * l.unit_price), 0) AS DECIMAL(35,4)) AS sales
  FROM o JOIN departments d ON d.department_id = o.department_id
  JOIN companies c ON c.company_id = d.company_id
  LEFT JOIN l ON l.order_id = o.order_id
  WHERE o.ordered_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND o.ordered_at < TIMESTAMPTZ '2025-01-31 00:00:00+00'
  GROUP BY 1, 2)
SELECT 1 AS line_no, chr(65279) || '月,会社名,売上金額' AS line
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY month, company_name COLLATE "C") AS INTEGER),
       month || ',' || company_name || ',' || CAST(sales AS VARCHAR)
FROM m
