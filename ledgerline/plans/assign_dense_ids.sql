-- Dense identity numbers from 1 in ascending order_id.
SELECT order_id, CAST(row_number() OVER (ORDER BY order_id) AS BIGINT) AS new_id
FROM (SELECT DISTINCT order_id FROM order_headers)
