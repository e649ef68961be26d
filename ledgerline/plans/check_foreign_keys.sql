-- Raw child rows whose non-null single-column foreign key names no parent row.
SELECT DISTINCT 'companies' AS child_table, 'region_id' AS child_column, CAST(c.company_id AS BIGINT) AS child_id, CAST(c.region_id AS BIGINT) AS missing_value
FROM companies c WHERE c.region_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM regions p WHERE p.region_id = c.region_id)
UNION ALL
SELECT DISTINCT 'departments' AS child_table, 'company_id' AS child_column, CAST(c.department_id AS BIGINT) AS child_id, CAST(c.company_id AS BIGINT) AS missing_value
FROM departments c WHERE c.company_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM companies p WHERE p.company_id = c.company_id)
UNION ALL
SELECT DISTINCT 'employees' AS child_table, 'department_id' AS child_column, CAST(c.employee_id AS BIGINT) AS child_id, CAST(c.department_id AS BIGINT) AS missing_value
FROM employees c WHERE c.department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments p WHERE p.department_id = c.department_id)
UNION ALL
SELECT DISTINCT 'products' AS child_table, 'product_category_id' AS child_column, CAST(c.product_id AS BIGINT) AS child_id, CAST(c.product_category_id AS BIGINT) AS missing_value
FROM products c WHERE c.product_category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_categories p WHERE p.product_category_id = c.product_category_id)
UNION ALL
SELECT DISTINCT 'order_headers' AS child_table, 'department_id' AS child_column, CAST(c.order_id AS BIGINT) AS child_id, CAST(c.department_id AS BIGINT) AS missing_value
FROM order_headers c WHERE c.department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments p WHERE p.department_id = c.department_id)
UNION ALL
SELECT DISTINCT 'order_headers' AS child_table, 'assigned_employee_id' AS child_column, CAST(c.order_id AS BIGINT) AS child_id, CAST(c.assigned_employee_id AS BIGINT) AS missing_value
FROM order_headers c WHERE c.assigned_employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.employee_id = c.assigned_employee_id)
UNION ALL
SELECT DISTINCT 'order_items' AS child_table, 'order_id' AS child_column, CAST(c.order_item_id AS BIGINT) AS child_id, CAST(c.order_id AS BIGINT) AS missing_value
FROM order_items c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers p WHERE p.order_id = c.order_id)
UNION ALL
SELECT DISTINCT 'order_items' AS child_table, 'product_id' AS child_column, CAST(c.order_item_id AS BIGINT) AS child_id, CAST(c.product_id AS BIGINT) AS missing_value
FROM order_items c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
