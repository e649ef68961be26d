-- Per model table: rows read, exact duplicates, rows that satisfy every rule, and distinct rows rejected.
-- Rules: required columns set; smallest first-column id wins a unique key; foreign keys name a loaded
-- parent; a non-null assignee is a loaded employee of the order's department. Parents load first.
WITH
rg0 AS (SELECT DISTINCT region_id, name FROM regions),
rg AS (
  SELECT * FROM (SELECT *, min(region_id) OVER (PARTITION BY name) AS m FROM rg0)
  WHERE region_id IS NOT NULL AND name IS NOT NULL AND region_id = m),
co0 AS (SELECT DISTINCT company_id, region_id, name, postal_code, city, address_line FROM companies),
co AS (
  SELECT * FROM (SELECT *, min(company_id) OVER (PARTITION BY name) AS m FROM co0)
  WHERE company_id IS NOT NULL AND region_id IS NOT NULL AND name IS NOT NULL AND postal_code IS NOT NULL
    AND city IS NOT NULL AND address_line IS NOT NULL AND company_id = m
    AND region_id IN (SELECT region_id FROM rg)),
dp0 AS (SELECT DISTINCT department_id, company_id, name FROM departments),
dp AS (
  SELECT * FROM (SELECT *, min(department_id) OVER (PARTITION BY company_id, name) AS m FROM dp0)
  WHERE department_id IS NOT NULL AND company_id IS NOT NULL AND name IS NOT NULL AND department_id = m
    AND company_id IN (SELECT company_id FROM co)),
em0 AS (SELECT DISTINCT employee_id, department_id, name, email FROM employees),
em AS (
  SELECT * FROM (SELECT *, min(employee_id) OVER (PARTITION BY department_id, name) AS m FROM em0)
  WHERE employee_id IS NOT NULL AND department_id IS NOT NULL AND name IS NOT NULL AND employee_id = m
    AND department_id IN (SELECT department_id FROM dp)),
pc0 AS (SELECT DISTINCT product_category_id, name FROM product_categories),
pc AS (
  SELECT * FROM (SELECT *, min(product_category_id) OVER (PARTITION BY name) AS m FROM pc0)
  WHERE product_category_id IS NOT NULL AND name IS NOT NULL AND product_category_id = m),
pr0 AS (SELECT DISTINCT product_id, product_category_id, name, unit_price, is_active FROM products),
pr AS (
  SELECT * FROM (SELECT *, min(product_id) OVER (PARTITION BY name) AS m FROM pr0)
  WHERE product_id IS NOT NULL AND product_category_id IS NOT NULL AND name IS NOT NULL
    AND unit_price IS NOT NULL AND is_active IS NOT NULL AND product_id = m
    AND product_category_id IN (SELECT product_category_id FROM pc)),
oh0 AS (SELECT DISTINCT order_id, department_id, assigned_employee_id, ordered_at, status FROM order_headers),
oh AS (
  SELECT * FROM oh0
  WHERE order_id IS NOT NULL AND department_id IS NOT NULL AND ordered_at IS NOT NULL AND status IS NOT NULL
    AND department_id IN (SELECT department_id FROM dp)
    AND (assigned_employee_id IS NULL OR EXISTS (
      SELECT 1 FROM em WHERE em.employee_id = oh0.assigned_employee_id AND em.department_id = oh0.department_id))),
oi0 AS (SELECT DISTINCT order_item_id, order_id, line_no, product_id, quantity, unit_price FROM order_items),
oi AS (
  SELECT * FROM (SELECT *, min(order_item_id) OVER (PARTITION BY order_id, line_no) AS m FROM oi0)
  WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL AND line_no IS NOT NULL AND product_id IS NOT NULL
    AND quantity IS NOT NULL AND unit_price IS NOT NULL AND order_item_id = m
    AND order_id IN (SELECT order_id FROM oh) AND product_id IN (SELECT product_id FROM pr)),
counts AS (
  SELECT 'regions' AS table_name, (SELECT count(*) FROM regions) AS n, (SELECT count(*) FROM rg0) AS d, (SELECT count(*) FROM rg) AS k
  UNION ALL SELECT 'companies', (SELECT count(*) FROM companies), (SELECT count(*) FROM co0), (SELECT count(*) FROM co)
  UNION ALL SELECT 'departments', (SELECT count(*) FROM departments), (SELECT count(*) FROM dp0), (SELECT count(*) FROM dp)
  UNION ALL SELECT 'employees', (SELECT count(*) FROM employees), (SELECT count(*) FROM em0), (SELECT count(*) FROM em)
  UNION ALL SELECT 'product_categories', (SELECT count(*) FROM product_categories), (SELECT count(*) FROM pc0), (SELECT count(*) FROM pc)
  UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM pr0), (SELECT count(*) FROM pr)
  UNION ALL SELECT 'order_headers', (SELECT count(*) FROM order_headers), (SELECT count(*) FROM oh0), (SELECT count(*) FROM oh)
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM oi0), (SELECT count(*) FROM oi))
SELECT table_name, n AS rows_read, n - d AS duplicates, k AS rows_loaded, d - k AS rows_rejected FROM counts
