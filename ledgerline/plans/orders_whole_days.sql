-- Orders from 2024-01-01 through the whole of 2024-03-31 UTC.
SELECT DISTINCT order_id, department_id, assigned_employee_id, ordered_at, status FROM order_headers
WHERE ordered_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND ordered_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'
