-- Every order with department, company and region resolved by id (inner joins).
WITH o AS (SELECT DISTINCT * FROM order_headers)
SELECT o.order_id, o.ordered_at, o.status, d.department_id, d.name AS department_name,
       c.company_id, c.name AS company_name, r.region_id, r.name AS region_name
FROM o JOIN departments d ON d.department_id = o.department_id
JOIN companies c ON c.company_id = d.company_id
JOIN regions r ON r.region_id = c.region_id
