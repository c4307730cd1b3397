SELECT order_id, warehouse_id, 1.3 * km AS road_km, road_km / 40 + 6 AS total_hours,
       (if(hour(created_at) < 10, created_at::TIMESTAMP, created_at::DATE + INTERVAL 25 HOUR)
        + to_microseconds(floor(total_hours * 3.6e9)::BIGINT))::DATE AS delivery_date,
       (row_number() OVER (PARTITION BY order_id ORDER BY total_hours, cost_ratio NULLS LAST, warehouse_id))::INT
           AS position
FROM {{warehouse_distances}} JOIN shop_orders USING (order_id) WHERE km <= 300
