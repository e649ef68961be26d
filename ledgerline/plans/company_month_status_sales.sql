-- Per company and month (whole days of 2024), sales per exact status, other spellings, total.
WITH o AS (SELECT DISTINCT * FROM order_headers),
l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY order_item_id) AS rn
    FROM order_items) WHERE rn = 1),
k AS (
  SELECT d.company_id, strftime(timezone('UTC', o.ordered_at), '%Y-%m') AS month, o.status,
         l.quantity * l.unit_price AS amount
  FROM o JOIN departments d ON d.department_id = o.department_id
  JOIN companies c ON c.company_id = d.company_id
  LEFT JOIN l ON l.order_id = o.order_id
  WHERE o.ordered_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    AND o.ordered_at < TIMESTAMPTZ '2025-01-01 00:00:00+00')
SELECT company_id, month,
  CAST(coalesce(sum(amount) FILTER (WHERE status = 'draft'), 0) AS DECIMAL(35,4)) AS draft,
  CAST(coalesce(sum(amount) FILTER (WHERE status = 'confirmed'), 0) AS DECIMAL(35,4)) AS confirmed,
  CAST(coalesce(sum(amount) FILTER (WHERE status = 'shipped'), 0) AS DECIMAL(35,4)) AS shipped,
  CAST(coalesce(sum(amount) FILTER (WHERE status = 'delivered'), 0) AS DECIMAL(35,4)) AS delivered,
  CAST(coalesce(sum(amount) FILTER (WHERE status = 'cancelled'), 0) AS DECIMAL(35,4)) AS cancelled,
  CAST(coalesce(sum(amount) FILTER (WHERE status NOT IN ('draft','confirmed','shipped','delivered','cancelled')), 0) AS DECIMAL(35,4)) AS other,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(35,4)) AS total
FROM k GROUP BY company_id, month
