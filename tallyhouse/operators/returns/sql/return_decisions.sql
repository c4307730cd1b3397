WITH decided AS (
    SELECT entity_key, r.line_id, l.order_id, r.quantity AS returned, l.quantity AS bought, shipping_amount,
           row_number() OVER (PARTITION BY l.order_id ORDER BY event_time, event_id) AS n,
           CASE WHEN o.order_id IS NULL THEN 'unknown_line'
                WHEN coalesce(delivered_at > event_time, true) THEN 'not_delivered'
                WHEN event_time > delivered_at + INTERVAL 30 DAY THEN 'too_late'
                WHEN product_type IN ('perishable', 'personalized', 'intimate') THEN 'restricted'
                WHEN n > 3 THEN 'over_limit' WHEN coalesce(returned < 1 OR returned > bought, true) THEN 'bad_quantity'
                ELSE 'eligible' END AS decision,
           decision = 'eligible' AND reason IN ('defective', 'wrong_item') AS sellers_fault,
           (100 * (total_price + coalesce(l.tax_amount, 0) - coalesce(l.discount_amount, 0)))::HUGEINT * 100
           - if(reason = 'changed_mind' AND product_type = 'electronics', 15, 0) * (100 * total_price)::HUGEINT AS worth
    FROM {{first_service_events}} r LEFT JOIN order_lines l USING (line_id)
    LEFT JOIN shop_orders o ON o.order_id = l.order_id LEFT JOIN products p ON p.product_id = l.product_id
    WHERE topic = 'return' AND r.status = 'requested'
)
SELECT entity_key, line_id, decision,
       CASE WHEN decision = 'eligible' THEN
           (sign(worth) * ((2 * abs(worth) * returned + 10000 * bought) // (20000 * bought)))::DECIMAL(18, 2)
           + if(n = min(n) FILTER (sellers_fault) OVER (PARTITION BY order_id), coalesce(shipping_amount, 0), 0)
       END::DECIMAL(18, 2) AS refund
FROM decided
