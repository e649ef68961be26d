-- Rows deleted with cancelled orders placed before 2024-01-01 UTC: the orders and all their lines.
WITH d AS (SELECT DISTINCT order_id FROM order_headers
           WHERE status = 'cancelled' AND ordered_at < TIMESTAMPTZ '2024-01-01 00:00:00+00')
SELECT 'order_headers' AS table_name, order_id AS row_id FROM d
UNION ALL
SELECT DISTINCT 'order_items', i.order_item_id FROM order_items i JOIN d ON d.order_id = i.order_id
