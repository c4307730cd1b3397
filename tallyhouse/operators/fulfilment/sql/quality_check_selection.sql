WITH sellers AS (
    SELECT seller_code, first(order_id ORDER BY created_at, order_id) AS debut,
           100 * count(*) FILTER (line_id IN (SELECT line_id FROM service_events WHERE topic = 'return')) > 8 * count(*)
               AS flagged
    FROM order_lines JOIN shop_orders USING (order_id) GROUP BY seller_code
)
SELECT order_id,
       CASE WHEN total_amount > 5000000 THEN 'high_value' WHEN bool_or(is_fragile) THEN 'fragile'
            WHEN bool_or(debut = order_id) THEN 'new_seller' WHEN bool_or(flagged) THEN 'flagged_seller' END
                AS mandatory,
       CASE WHEN count(weight_grams) = count(*) THEN sum(quantity::BIGINT * weight_grams) END::BIGINT AS expected_grams,
       abs(packed_grams - expected_grams) <= greatest(0.05 * expected_grams, 50) AS weight_ok,
       ('0x' || sha256('inspection:' || order_id)[:8])::BIGINT % 100 < 10 AS sampled,
       mandatory IS NOT NULL OR sampled AS inspect
FROM order_lines LEFT JOIN sellers USING (seller_code) JOIN {{placed_orders}} USING (order_id)
LEFT JOIN products USING (product_id)
GROUP BY order_id, total_amount, packed_grams
