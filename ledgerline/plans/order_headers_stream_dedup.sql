-- One row per order as stored.
SELECT DISTINCT order_id, department_id, assigned_employee_id, ordered_at, status FROM order_headers
