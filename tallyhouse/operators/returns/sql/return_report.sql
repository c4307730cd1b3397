WITH sold AS (
    SELECT unnest(['category', 'sku']) AS dimension,
           unnest([coalesce(category_id::TEXT, 'unknown'), l.sku]) AS dimension_value,
           date_trunc('month', delivered_at)::DATE AS month, line_id, quantity
    FROM order_lines l JOIN shop_orders USING (order_id) LEFT JOIN products USING (product_id)
    WHERE delivered_at IS NOT NULL
), reasons AS (
    SELECT dimension, dimension_value, month, coalesce(r.reason, 'unknown') AS why, count(*) AS n,
           sum(r.quantity) AS units, sum(c.amount) AS paid
    FROM sold JOIN {{first_service_events}} r USING (line_id)
    LEFT JOIN {{first_service_events}} c ON c.topic = r.topic AND c.entity_key = r.entity_key AND c.status = 'completed'
    WHERE r.topic = 'return' AND r.status = 'requested' GROUP BY ALL
)
SELECT dimension, dimension_value, month, units_sold, coalesce(sum(n), 0)::BIGINT AS returns,
       coalesce(sum(units), 0)::BIGINT AS units_returned, coalesce(sum(paid), 0)::DECIMAL(28, 2) AS refund_cost,
       units_returned / nullif(units_sold, 0) AS return_rate, first(why ORDER BY n DESC, why) AS top_reason
FROM (SELECT dimension, dimension_value, month, sum(quantity)::BIGINT AS units_sold FROM sold GROUP BY ALL)
LEFT JOIN reasons USING (dimension, dimension_value, month) GROUP BY dimension, dimension_value, month, units_sold
