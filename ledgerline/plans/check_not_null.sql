-- Every raw row (by first-column id) that lacks a value in a required column.
SELECT DISTINCT 'regions' AS table_name, CAST(region_id AS BIGINT) AS row_id, 'region_id' AS column_name FROM regions WHERE region_id IS NULL
UNION ALL
SELECT DISTINCT 'regions' AS table_name, CAST(region_id AS BIGINT) AS row_id, 'name' AS column_name FROM regions WHERE name IS NULL
UNION ALL
SELECT DISTINCT 'companies' AS table_name, CAST(company_id AS BIGINT) AS row_id, 'company_id' AS column_name FROM companies WHERE company_id IS NULL
UNION ALL
SELECT DISTINCT 'companies' AS table_name, CAST(company_id AS BIGINT) AS row_id, 'region_id' AS column_name FROM companies WHERE region_id IS NULL
UNION ALL
SELECT DISTINCT 'companies' AS table_name, CAST(company_id AS BIGINT) AS row_id, 'name' AS column_name FROM companies WHERE name IS NULL
UNION ALL
SELECT DISTINCT 'companies' AS table_name, CAST(company_id AS BIGINT) AS row_id, 'postal_code' AS column_name FROM companies WHERE postal_code IS NULL
UNION ALL
SELECT DISTINCT 'companies' AS table_name, CAST(company_id AS BIGINT) AS row_id, 'city' AS column_name FROM companies WHERE city IS NULL
UNION ALL
SELECT DISTINCT 'companies' AS table_name, CAST(company_id AS BIGINT) AS row_id, 'address_line' AS column_name FROM companies WHERE address_line IS NULL
UNION ALL
SELECT DISTINCT 'departments' AS table_name, CAST(department_id AS BIGINT) AS row_id, 'department_id' AS column_name FROM departments WHERE department_id IS NULL
UNION ALL
SELECT DISTINCT 'departments' AS table_name, CAST(department_id AS BIGINT) AS row_id, 'company_id' AS column_name FROM departments WHERE company_id IS NULL
UNION ALL
SELECT DISTINCT 'departments' AS table_name, CAST(department_id AS BIGINT) AS row_id, 'name' AS column_name FROM departments WHERE name IS NULL
UNION ALL
SELECT DISTINCT 'employees' AS table_name, CAST(employee_id AS BIGINT) AS row_id, 'employee_id' AS column_name FROM employees WHERE employee_id IS NULL
UNION ALL
SELECT DISTINCT 'employees' AS table_name, CAST(employee_id AS BIGINT) AS row_id, 'department_id' AS column_name FROM employees WHERE department_id IS NULL
UNION ALL
SELECT DISTINCT 'employees' AS table_name, CAST(employee_id AS BIGINT) AS row_id, 'name' AS column_name FROM employees WHERE name IS NULL
UNION ALL
SELECT DISTINCT 'product_categories' AS table_name, CAST(product_category_id AS BIGINT) AS row_id, 'product_category_id' AS column_name FROM product_categories WHERE product_category_id IS NULL
UNION ALL
SELECT DISTINCT 'product_categories' AS table_name, CAST(product_category_id AS BIGINT) AS row_id, 'name' AS column_name FROM product_categories WHERE name IS NULL
UNION ALL
SELECT DISTINCT 'products' AS table_name, CAST(product_id AS BIGINT) AS row_id, 'product_id' AS column_name FROM products WHERE product_id IS NULL
UNION ALL
SELECT DISTINCT 'products' AS table_name, CAST(product_id AS BIGINT) AS row_id, 'product_category_id' AS column_name FROM products WHERE product_category_id IS NULL
UNION ALL
SELECT DISTINCT 'products' AS table_name, CAST(product_id AS BIGINT) AS row_id, 'name' AS column_name FROM products WHERE name IS NULL
UNION ALL
SELECT DISTINCT 'products' AS table_name, CAST(product_id AS BIGINT) AS row_id, 'unit_price' AS column_name FROM products WHERE unit_price IS NULL
UNION ALL
SELECT DISTINCT 'products' AS table_name, CAST(product_id AS BIGINT) AS row_id, 'is_active' AS column_name FROM products WHERE is_active IS NULL
UNION ALL
SELECT DISTINCT 'order_headers' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'order_id' AS column_name FROM order_headers WHERE order_id IS NULL
UNION ALL
SELECT DISTINCT 'order_headers' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'department_id' AS column_name FROM order_headers WHERE department_id IS NULL
UNION ALL
SELECT DISTINCT 'order_headers' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'ordered_at' AS column_name FROM order_headers WHERE ordered_at IS NULL
UNION ALL
SELECT DISTINCT 'order_headers' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'status' AS column_name FROM order_headers WHERE status IS NULL
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS row_id, 'order_item_id' AS column_name FROM order_items WHERE order_item_id IS NULL
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS row_id, 'order_id' AS column_name FROM order_items WHERE order_id IS NULL
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS row_id, 'line_no' AS column_name FROM order_items WHERE line_no IS NULL
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS row_id, 'product_id' AS column_name FROM order_items WHERE product_id IS NULL
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS row_id, 'quantity' AS column_name FROM order_items WHERE quantity IS NULL
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS row_id, 'unit_price' AS column_name FROM order_items WHERE unit_price IS NULL
