WITH timed AS (
    SELECT warehouse_id, order_id, created_at::DATE AS day, hour(created_at) AS h,
           sum(quantity) OVER (PARTITION BY warehouse_id, day, h) AS hourly
    FROM order_lines JOIN {{placed_orders}} USING (order_id) WHERE warehouse_id IS NOT NULL
)
SELECT warehouse_id, day, count(DISTINCT order_id) AS orders, orders / nullif(orders_per_day, 0) AS utilisation,
       max(hourly)::BIGINT AS peak_units, count(DISTINCT h) FILTER (hourly > units_per_hour) AS hours_over
FROM timed LEFT JOIN tree_nodes ON node_id = warehouse_id GROUP BY warehouse_id, day, orders_per_day
