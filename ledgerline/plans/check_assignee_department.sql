-- Orders whose non-null assignee is not an employee of the order's department.
WITH o AS (SELECT DISTINCT order_id, department_id, assigned_employee_id FROM order_headers WHERE assigned_employee_id IS NOT NULL)
SELECT o.order_id, o.department_id, o.assigned_employee_id,
       (SELECT max(e.department_id) FROM employees e WHERE e.employee_id = o.assigned_employee_id) AS employee_department_id
FROM o
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = o.assigned_employee_id AND e.department_id = o.department_id)
