-- Departments, companies, regions and the total, in the order of the Unicode root collation.
WITH o AS (SELECT DISTINCT * FROM order_headers
           WHERE ordered_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND ordered_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY order_item_id) AS rn FROM order_items) WHERE rn = 1),
a AS (SELECT order_id, sum(quantity * unit_price) AS amount FROM l GROUP BY order_id),
f AS (SELECT r.region_id, r.name AS rn, c.company_id, c.name AS cn, d.department_id, d.name AS dn, a.amount
      FROM o JOIN departments d USING (department_id) JOIN companies c ON c.company_id = d.company_id
      JOIN regions r ON r.region_id = c.region_id LEFT JOIN a USING (order_id)),
g AS (SELECT 'department' AS level, region_id, rn, company_id, cn, department_id, dn, count(*) AS orders, sum(amount) AS sales FROM f GROUP BY ALL
      UNION ALL SELECT 'company', region_id, rn, company_id, cn, NULL, NULL, count(*), sum(amount) FROM f GROUP BY ALL
      UNION ALL SELECT 'region', region_id, rn, NULL, NULL, NULL, NULL, count(*), sum(amount) FROM f GROUP BY ALL
      UNION ALL SELECT 'total', NULL, NULL, NULL, NULL, NULL, NULL, count(*), sum(amount) FROM f)
SELECT CAST(row_number() OVER (ORDER BY level = 'total', rn COLLATE icu_noaccent NULLS LAST, region_id, level = 'region',
            cn COLLATE icu_noaccent NULLS LAST, company_id, level = 'company', dn COLLATE icu_noaccent NULLS LAST, department_id) AS INTEGER) AS line_no,
       level, region_id, company_id, department_id,
       CASE level WHEN 'department' THEN dn WHEN 'company' THEN cn WHEN 'region' THEN rn END AS name,
       orders, CAST(coalesce(sales, 0) AS DECIMAL(38,4)) AS sales
FROM g
