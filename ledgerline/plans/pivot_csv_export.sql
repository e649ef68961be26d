-- Lines of the pivot CSV: companies in first-seen order of the monthly report, label quoted.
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
  GROUP BY 1, 2),
firsts AS (SELECT company_name, min(month) AS first_month FROM m GROUP BY company_name),
cells AS (
  SELECT f.company_name, f.first_month, mo.month,
         coalesce((SELECT m.sales FROM m WHERE m.company_name = f.company_name AND m.month = mo.month), 0) AS sales
  FROM firsts f,
       (SELECT strftime(x, '%Y-%m') AS month FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(x)) mo),
rows AS (
  SELECT company_name, first_month,
         string_agg(CAST(CAST(sales AS DECIMAL(35,4)) AS VARCHAR), ',' ORDER BY month) AS cells
  FROM cells GROUP BY company_name, first_month)
SELECT 1 AS line_no,
       '会社名,2024-01,2024-02,2024-03,2024-04,2024-05,2024-06,2024-07,2024-08,2024-09,2024-10,2024-11,2024-12' AS line
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY first_month, company_name COLLATE "C") AS INTEGER),
       '"' || replace(company_name, '"', '""') || '",' || cells
FROM rows
