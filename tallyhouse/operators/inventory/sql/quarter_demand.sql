SELECT warehouse_id, product_id, sum(quantity)::BIGINT AS demand
FROM order_lines JOIN {{placed_orders}} USING (order_id)
WHERE created_at >= DATE '2025-07-01' - 90 AND created_at < DATE '2025-07-01' GROUP BY ALL
