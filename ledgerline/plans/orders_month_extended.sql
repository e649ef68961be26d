-- Orders from 2024-01-15 up to 2024-01-31 + 1 month = 2024-02-29 (exclusive), UTC.
SELECT DISTINCT order_id, department_id, assigned_employee_id, ordered_at, status FROM order_headers
WHERE ordered_at >= TIMESTAMPTZ '2024-01-15 00:00:00+00' AND ordered_at < TIMESTAMPTZ '2024-02-29 00:00:00+00'
