-- Key values of primary and unique keys held by two or more distinct raw rows.
SELECT 'regions' AS table_name, 'region_id' AS key_columns, [CAST(region_id AS VARCHAR)] AS key_values, count(*) AS row_count
FROM (SELECT DISTINCT * FROM regions) WHERE region_id IS NOT NULL GROUP BY region_id HAVING count(*) > 1
UNION ALL
SELECT 'regions' AS table_name, 'name' AS key_columns, [CAST(name AS VARCHAR)] AS key_values, count(*) AS row_count
FROM (SELECT DISTINCT * FROM regions) WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'companies' AS table_name, 'company_id' AS key_columns, [CAST(company_id AS VARCHAR)] AS key_values, count(*) AS row_count
FROM (SELECT DISTINCT * FROM companies) WHERE company_id IS NOT NULL GROUP BY company_id HAVING count(*) > 1
UNION ALL
SELECT 'companies' AS table_name, 'name' AS key_columns, [CAST(name AS VARCHAR)] AS key_values, count(*) AS row_count
FROM (SELECT DISTINCT * FROM companies) WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'departments' AS table_name, 'department_id' AS key_columns, [CAST(department_id AS VARCHAR)] AS key_values, count(*) AS row_count
FROM (SELECT DISTINCT * FROM departments) WHERE department_id IS NOT NULL GROUP BY department_id HAVING count(*) > 1
UNION ALL
SELECT 'departments' AS table_name, 'company_id,name' AS key_columns, [CAST(company_id AS VARCHAR), CAST(name AS VARCHAR)] AS key_values, count(*) AS row_count
FROM (SELECT DISTINCT * FROM departments) WHERE company_id IS NOT NULL AND name IS NOT NULL GROUP BY company_id, name HAVING count(*) > 1
UNION ALL
SELECT 'employees' AS table_name, 'employee_id' AS key_columns, [CAST(employee_id AS VARCHAR)] AS key_values, count(*) AS row_count
FROM (SELECT DISTINCT * FROM employees) WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) > 1
UNION ALL
SELECT 'employees' AS table_name, 'department_id,name' AS key_columns, [CAST(department_id AS VARCHAR), CAST(name AS VARCHAR)] AS key_values, count(*) AS row_count
FROM (SELECT DISTINCT * FROM employees) WHERE department_id IS NOT NULL AND name IS NOT NULL GROUP BY department_id, name HAVING count(*) > 1
UNION ALL
SELECT 'product_categories' AS table_name, 'product_category_id' AS key_columns, [CAST(product_category_id AS VARCHAR)] AS key_values, count(*) AS row_count
FROM (SELECT DISTINCT * FROM product_categories) WHERE product_category_id IS NOT NULL GROUP BY product_category_id HAVING count(*) > 1
UNION ALL
SELECT 'product_categories' AS table_name, 'name' AS key_columns, [CAST(name AS VARCHAR)] AS key_values, count(*) AS row_count
FROM (SELECT DISTINCT * FROM product_categories) WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS key_columns, [CAST(product_id AS VARCHAR)] AS key_values, count(*) AS row_count
FROM (SELECT DISTINCT * FROM products) WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'products' AS table_name, 'name' AS key_columns, [CAST(name AS VARCHAR)] AS key_values, count(*) AS row_count
FROM (SELECT DISTINCT * FROM products) WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'order_headers' AS table_name, 'order_id' AS key_columns, [CAST(order_id AS VARCHAR)] AS key_values, count(*) AS row_count
FROM (SELECT DISTINCT * FROM order_headers) WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS key_columns, [CAST(order_item_id AS VARCHAR)] AS key_values, count(*) AS row_count
FROM (SELECT DISTINCT * FROM order_items) WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1
UNION ALL
SELECT 'order_items' AS table_name, 'order_id,line_no' AS key_columns, [CAST(order_id AS VARCHAR), CAST(line_no AS VARCHAR)] AS key_values, count(*) AS row_count
FROM (SELECT DISTINCT * FROM order_items) WHERE order_id IS NOT NULL AND line_no IS NOT NULL GROUP BY order_id, line_no HAVING count(*) > 1
