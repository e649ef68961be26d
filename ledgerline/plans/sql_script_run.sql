-- Sales per company and their share of all companies' sales.
WITH o AS (SELECT DISTINCT * FROM order_headers
           WHERE ordered_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND ordered_at < TIMESTAMPTZ '2025-01-31 00:00:00+00'),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY order_item_id) AS rn FROM order_items) WHERE rn = 1),
a AS (SELECT order_id, sum(quantity * unit_price) AS amount FROM l GROUP BY order_id),
s AS (SELECT c.company_id, c.name AS company_name, CAST(coalesce(sum(a.amount), 0) AS DECIMAL(35,4)) AS sales
      FROM o JOIN departments d USING (department_id) JOIN companies c ON c.company_id = d.company_id LEFT JOIN a USING (order_id)
      GROUP BY c.company_id, c.name)
SELECT company_id, company_name, sales,
       CASE WHEN sum(sales) OVER () = 0 THEN NULL ELSE CAST(sales AS DOUBLE) / CAST(sum(sales) OVER () AS DOUBLE) END AS share
FROM s
