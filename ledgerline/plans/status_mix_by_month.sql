-- Orders per month and stored status spelling, normalised spelling, and whether it is usual.
WITH o AS (SELECT DISTINCT * FROM order_headers),
g AS (SELECT strftime(timezone('UTC', ordered_at), '%Y-%m') AS month, status, count(*) AS orders
      FROM o GROUP BY 1, 2)
SELECT month, status, orders, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS normalized,
       lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('draft','confirmed','shipped','delivered','cancelled')
         AND lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = status AS usual
FROM g
