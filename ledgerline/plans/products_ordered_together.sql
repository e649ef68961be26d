-- The ten products that share the most orders with each product.
WITH l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY order_item_id) AS rn
    FROM order_items) WHERE rn = 1),
b AS (SELECT DISTINCT order_id, product_id FROM l),
n AS (SELECT product_id, count(*) AS product_orders FROM b GROUP BY 1),
p AS (
  SELECT x.product_id, y.product_id AS partner_id, count(*) AS shared_orders
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id
  GROUP BY 1, 2)
SELECT product_id, partner_id,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY shared_orders DESC, partner_id) AS INTEGER) AS position,
       shared_orders, product_orders, shared_orders / product_orders AS share
FROM p JOIN n USING (product_id)
QUALIFY position <= 10
