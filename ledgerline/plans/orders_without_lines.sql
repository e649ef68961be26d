-- Orders that no order_items row names.
SELECT DISTINCT order_id, ordered_at, status FROM order_headers h
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = h.order_id)
