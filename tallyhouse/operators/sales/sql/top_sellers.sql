WITH facts AS (
    SELECT unnest(['product', 'category']) AS dimension,
           unnest([product_id::TEXT, coalesce(category_id::TEXT, 'unknown')]) AS dimension_value, order_id, quantity,
           total_price - coalesce(l.discount_amount, 0) AS net, quantity * cost_price AS cost
    FROM order_lines l JOIN {{placed_orders}} USING (order_id) LEFT JOIN products USING (product_id)
)
SELECT dimension, dimension_value, sum(net)::DECIMAL(28, 2) AS revenue, sum(quantity)::BIGINT AS units,
       count(DISTINCT order_id) AS orders, 1 - sum(cost) / nullif(sum(net) FILTER (cost IS NOT NULL), 0) AS margin,
       (row_number() OVER (PARTITION BY dimension ORDER BY revenue DESC, dimension_value))::INT AS position,
       100 * revenue / nullif(sum(revenue) OVER (PARTITION BY dimension), 0) AS percentage
FROM facts GROUP BY dimension, dimension_value QUALIFY position <= 10
