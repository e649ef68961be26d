-- Per company: months with a kept order (month-extended range), total over 2024-01..2024-12,
-- and the total of the extra month 2025-01.
WITH o AS (SELECT DISTINCT * FROM order_headers),
l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY order_item_id) AS rn
    FROM order_items) WHERE rn = 1),
kept AS (
  SELECT c.company_id, c.name AS company_name, strftime(timezone('UTC', o.ordered_at), '%Y-%m') AS month,
         l.quantity * l.unit_price AS amount
  FROM o
  JOIN departments d ON d.department_id = o.department_id
  JOIN companies c ON c.company_id = d.company_id
  LEFT JOIN l ON l.order_id = o.order_id
  WHERE o.ordered_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    AND o.ordered_at < TIMESTAMPTZ '2025-01-31 00:00:00+00')
SELECT company_id, company_name, count(DISTINCT month) AS months_with_orders,
       CAST(coalesce(sum(amount) FILTER (WHERE month <= '2024-12'), 0) AS DECIMAL(38,4)) AS total,
       CAST(coalesce(sum(amount) FILTER (WHERE month > '2024-12'), 0) AS DECIMAL(38,4)) AS extra_month_total
FROM kept GROUP BY company_id, company_name
