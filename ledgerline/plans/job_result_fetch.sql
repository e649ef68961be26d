-- Lines of a fetched job result: the stored BOM CSV of the whole-days summary, as written.
WITH o AS (SELECT DISTINCT * FROM order_headers),
l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY order_item_id) AS rn
    FROM order_items) WHERE rn = 1),
s AS (SELECT order_id, count(*) AS item_count, sum(quantity * unit_price) AS total_amount FROM l GROUP BY order_id),
r AS (
  SELECT o.order_id, o.ordered_at, strftime(timezone('UTC', o.ordered_at), '%Y-%m-%d') AS ordered_date, o.status,
         rg.name AS region_name, c.name AS company_name, d.name AS department_name,
         coalesce(e.name, '') AS employee_name, coalesce(s.item_count, 0) AS item_count,
         CAST(coalesce(s.total_amount, 0) AS DECIMAL(35,4)) AS total_amount
  FROM o JOIN departments d ON d.department_id = o.department_id
  JOIN companies c ON c.company_id = d.company_id
  JOIN regions rg ON rg.region_id = c.region_id
  LEFT JOIN employees e ON e.employee_id = o.assigned_employee_id
  LEFT JOIN s ON s.order_id = o.order_id
  WHERE o.ordered_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND o.ordered_at < TIMESTAMPTZ '2025-01-01 00:00:00+00')
SELECT 1 AS line_no, chr(65279) || '注文ID,注文日,ステータス,地域名,会社名,部署名,担当者名,明細数,合計金額' AS line
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY ordered_at, order_id) AS INTEGER),
       CAST(order_id AS VARCHAR) || ',' || ordered_date || ',' || CASE WHEN status IS NULL THEN '' WHEN regexp_matches(status, '[",\r\n]') THEN '"' || replace(status, '"', '""') || '"' ELSE status END || ',' || CASE WHEN region_name IS NULL THEN '' WHEN regexp_matches(region_name, '[",\r\n]') THEN '"' || replace(region_name, '"', '""') || '"' ELSE region_name END || ',' ||
       CASE WHEN company_name IS NULL THEN '' WHEN regexp_matches(company_name, '[",\r\n]') THEN '"' || replace(company_name, '"', '""') || '"' ELSE company_name END || ',' || CASE WHEN department_name IS NULL THEN '' WHEN regexp_matches(department_name, '[",\r\n]') THEN '"' || replace(department_name, '"', '""') || '"' ELSE department_name END || ',' || CASE WHEN employee_name IS NULL THEN '' WHEN regexp_matches(employee_name, '[",\r\n]') THEN '"' || replace(employee_name, '"', '""') || '"' ELSE employee_name END || ',' ||
       CAST(item_count AS VARCHAR) || ',' || CAST(total_amount AS VARCHAR)
FROM r
