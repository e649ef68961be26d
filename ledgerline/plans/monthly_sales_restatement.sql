-- Sales per company and month, split into orders that arrived before and after later months had begun.
WITH o AS (SELECT DISTINCT * FROM order_headers),
l AS (
  SELECT order_id, sum(quantity * unit_price) AS amount FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY order_item_id) AS rn
    FROM order_items) WHERE rn = 1 GROUP BY 1),
m AS (SELECT *, strftime(timezone('UTC', ordered_at), '%Y-%m') AS month FROM o),
s AS (SELECT *, coalesce(max(month) OVER (ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > month, false) AS late FROM m)
SELECT d.company_id, s.month, count(*) FILTER (WHERE late) AS late_orders,
       CAST(coalesce(sum(amount) FILTER (WHERE late), 0) AS DECIMAL(35,4)) AS late_sales,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT late), 0) AS DECIMAL(35,4)) AS on_time_sales,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(35,4)) AS final_sales
FROM s JOIN departments d ON d.department_id = s.department_id
LEFT JOIN l ON l.order_id = s.order_id
GROUP BY 1, 2
