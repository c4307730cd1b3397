WITH carts AS (
    SELECT (min(event_time) FILTER (event_type = 'add_to_cart'))::DATE AS day,
           first(device_type ORDER BY event_time, event_id) FILTER (event_type = 'add_to_cart') AS device,
           sum(coalesce(quantity, 1) * amount::DECIMAL(28, 2)) FILTER (event_type = 'add_to_cart') AS worth,
           CASE WHEN bool_or(event_type = 'purchase') THEN 'converted'
                WHEN max(event_time) <= TIMESTAMP '2025-06-30' THEN 'abandoned' ELSE 'open' END AS state
    FROM {{distinct_storefront}} WHERE cart_id IS NOT NULL GROUP BY cart_id
)
SELECT day, coalesce(device, 'unknown') AS device_type, count(*) AS started,
       count(*) FILTER (state = 'converted') AS converted, count(*) FILTER (state = 'abandoned') AS abandoned,
       count(*) FILTER (state = 'open') AS still_open, abandoned / nullif(converted + abandoned, 0) AS abandonment_rate,
       coalesce(sum(worth) FILTER (state = 'abandoned'), 0)::DECIMAL(28, 2) AS abandoned_value
FROM carts WHERE day IS NOT NULL GROUP BY day, device_type
