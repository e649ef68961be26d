-- Every order with its assignee's name and whether it is unassigned, unknown or assigned.
WITH o AS (SELECT DISTINCT order_id, assigned_employee_id FROM order_headers)
SELECT o.order_id, o.assigned_employee_id, e.name AS employee_name,
       CASE WHEN o.assigned_employee_id IS NULL THEN 'unassigned'
            WHEN e.employee_id IS NULL THEN 'unknown' ELSE 'assigned' END AS assignment
FROM o LEFT JOIN employees e ON e.employee_id = o.assigned_employee_id
