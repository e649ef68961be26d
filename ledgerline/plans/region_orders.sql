-- Orders of region 'Greywater' in the closed range 2024-01-01..2024-12-31.
WITH o AS (SELECT DISTINCT * FROM order_headers)
SELECT o.order_id, c.company_id, o.ordered_at
FROM o JOIN departments d ON d.department_id = o.department_id
JOIN companies c ON c.company_id = d.company_id
JOIN regions r ON r.region_id = c.region_id
WHERE r.name = 'Greywater'
  AND o.ordered_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND o.ordered_at <= TIMESTAMPTZ '2024-12-31 00:00:00+00'
