-- Inactive products, the distinct lines referencing them, and whether they can be deleted.
SELECT p.product_id, p.name,
       (SELECT count(DISTINCT i.order_item_id) FROM order_items i WHERE i.product_id = p.product_id) AS referencing_lines,
       (SELECT count(DISTINCT i.order_item_id) FROM order_items i WHERE i.product_id = p.product_id) = 0 AS deletable
FROM products p WHERE NOT p.is_active
