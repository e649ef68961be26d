-- Long calendar pivot: every company with an order in the month-extended range
-- by every month 2024-01..2024-12, gaps 0.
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
    AND o.ordered_at < TIMESTAMPTZ '2025-01-31 00:00:00+00'),
companies_seen AS (SELECT DISTINCT company_id, company_name FROM kept),
months AS (SELECT strftime(m, '%Y-%m') AS month FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m))
SELECT cs.company_id, cs.company_name, m.month,
       CAST(coalesce((SELECT sum(k.amount) FROM kept k
                      WHERE k.company_id = cs.company_id AND k.month = m.month), 0) AS DECIMAL(38,4)) AS sales
FROM companies_seen cs, months m
