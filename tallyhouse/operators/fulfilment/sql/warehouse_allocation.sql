WITH candidates AS (
    SELECT line_id, d.warehouse_id, quantity, stock,
           0.4 * (1000 - km) + 30 * least(stock / quantity, 1) + 10 * (1 - coalesce(cost_ratio, 1))
           + if(l.warehouse_id = d.warehouse_id, 2, 0) AS score
    FROM order_lines l JOIN shop_orders USING (order_id) JOIN {{warehouse_distances}} d USING (order_id)
    JOIN {{warehouse_stock}} s ON s.product_id = l.product_id AND s.warehouse_id = d.warehouse_id
    WHERE quantity > 0 AND stock > 0 AND lower(status) IN ('confirmed', 'processing')
)
SELECT line_id, warehouse_id, score,
       least(stock, quantity + stock - sum(stock) OVER (PARTITION BY line_id ORDER BY score DESC, warehouse_id))::BIGINT
           AS allocated,
       greatest(quantity - sum(stock) OVER (PARTITION BY line_id), 0)::BIGINT AS shortfall
FROM candidates QUALIFY allocated > 0
