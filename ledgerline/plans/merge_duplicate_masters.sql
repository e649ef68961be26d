-- Per table the id that stays for each id; parents first, so that children compare under it.
WITH r AS (SELECT DISTINCT region_id AS id, coalesce(min(region_id) OVER (PARTITION BY name), region_id) AS keep, name FROM regions),
rm AS (SELECT id, CASE WHEN name IS NULL THEN id ELSE keep END AS keep FROM r),
cm AS (SELECT DISTINCT company_id AS id, CASE WHEN name IS NULL THEN company_id ELSE min(company_id) OVER (PARTITION BY name) END AS keep FROM companies),
d AS (SELECT DISTINCT department_id, coalesce(cm.keep, company_id) AS company_id, name FROM departments LEFT JOIN cm ON cm.id = company_id),
dm AS (SELECT department_id AS id, CASE WHEN name IS NULL OR company_id IS NULL THEN department_id
              ELSE min(department_id) OVER (PARTITION BY company_id, name) END AS keep FROM d),
e AS (SELECT DISTINCT employee_id, coalesce(dm.keep, department_id) AS department_id, name FROM employees LEFT JOIN dm ON dm.id = department_id),
em AS (SELECT employee_id AS id, CASE WHEN name IS NULL OR department_id IS NULL THEN employee_id
              ELSE min(employee_id) OVER (PARTITION BY department_id, name) END AS keep FROM e),
gm AS (SELECT DISTINCT product_category_id AS id, CASE WHEN name IS NULL THEN product_category_id ELSE min(product_category_id) OVER (PARTITION BY name) END AS keep FROM product_categories),
pm AS (SELECT DISTINCT product_id AS id, CASE WHEN name IS NULL THEN product_id ELSE min(product_id) OVER (PARTITION BY name) END AS keep FROM products),
m AS (SELECT 'regions' AS table_name, id, keep FROM rm UNION ALL SELECT 'companies', id, keep FROM cm
      UNION ALL SELECT 'departments', id, keep FROM dm UNION ALL SELECT 'employees', id, keep FROM em
      UNION ALL SELECT 'product_categories', id, keep FROM gm UNION ALL SELECT 'products', id, keep FROM pm),
refs AS (
  SELECT 'regions' AS table_name, region_id AS id FROM (SELECT DISTINCT * FROM companies)
  UNION ALL SELECT 'companies', company_id FROM (SELECT DISTINCT * FROM departments)
  UNION ALL SELECT 'departments', department_id FROM (SELECT DISTINCT * FROM employees)
  UNION ALL SELECT 'departments', department_id FROM (SELECT DISTINCT * FROM order_headers)
  UNION ALL SELECT 'employees', assigned_employee_id FROM (SELECT DISTINCT * FROM order_headers)
  UNION ALL SELECT 'product_categories', product_category_id FROM (SELECT DISTINCT * FROM products)
  UNION ALL SELECT 'products', product_id FROM (SELECT DISTINCT * FROM order_items)),
counted AS (SELECT table_name, id, count(*) AS n FROM refs GROUP BY ALL)
SELECT m.table_name, m.id AS old_id, m.keep AS new_id, coalesce(c.n, 0) AS moved_references
FROM m LEFT JOIN counted c ON c.table_name = m.table_name AND c.id = m.id
WHERE m.keep <> m.id
