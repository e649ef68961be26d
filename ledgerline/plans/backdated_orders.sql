-- Orders more than 24 hours before the latest time among orders with a smaller id.
WITH o AS (SELECT DISTINCT order_id, ordered_at FROM order_headers),
h AS (SELECT order_id, ordered_at,
             max(ordered_at) OVER (ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
      FROM o)
SELECT order_id, ordered_at, high_water,
       (epoch_us(high_water) - epoch_us(ordered_at)) / 3600000000.0 AS lag_hours
FROM h WHERE ordered_at < high_water - INTERVAL 24 HOURS
