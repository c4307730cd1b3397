WITH facts AS (
    SELECT seller_code, created_at AS moment, lower(o.status) = 'cancelled' AS cancelled,
           shipped_at <= created_at + to_hours(if(shipping_type = 'international', 48, 24)) AS punctual,
           EXISTS (SELECT 1 FROM service_events e WHERE topic = 'return' AND reason IN ('defective', 'wrong_item')
                   AND e.order_id = o.order_id AND e.seller_code = s.seller_code) AS faulty
    FROM (SELECT DISTINCT seller_code, order_id FROM order_lines) s JOIN shop_orders o USING (order_id)
    UNION ALL BY NAME
    SELECT seller_code, r.created_at AS moment, rating AS stars
    FROM reviews r JOIN products USING (product_id) WHERE r.status = 'approved'
    UNION ALL BY NAME
    SELECT o.seller_code, o.event_time AS moment, (epoch_us(r.event_time) - epoch_us(o.event_time)) / 3.6e9 AS hours,
           coalesce(hours <= 24, false) AS answered
    FROM {{first_service_events}} o LEFT JOIN {{first_service_events}} r
      ON r.topic = o.topic AND r.entity_key = o.entity_key AND r.status = 'replied'
    WHERE o.topic = 'ticket' AND o.status = 'opened'
), scored AS (
    SELECT seller_code, DATE '2025-06-01' + 30 * floor((moment::DATE - DATE '2025-06-01') / 30)::INT AS period_start,
           avg(punctual::INT) AS on_time, avg(cancelled::INT) AS cancels, avg(faulty::INT) AS faults,
           avg(stars) AS rating,
           avg(answered::INT) AS replies, avg(hours) AS wait,
           round(15 * least(replies / 0.9, 1) + 10 * if(wait > 4, 4 / wait, 1) + 30 * least(on_time / 0.95, 1)
                 + 20 * if(cancels > 0.03, 0.03 / cancels, 1) + 15 * if(faults > 0.05, 0.05 / faults, 1)
                 + 10 * least(rating / 4.5, 1), 6) AS score
    FROM facts WHERE seller_code IS NOT NULL GROUP BY seller_code, period_start HAVING cancels IS NOT NULL
)
SELECT *, CASE WHEN (SELECT count(*) FROM scored p WHERE p.seller_code = s.seller_code AND p.score < 40
                     AND s.period_start - p.period_start IN (0, 30, 60)) = 3 THEN 'suspended'
               WHEN score > 90 THEN 'star' WHEN score >= 75 THEN 'preferred' WHEN score >= 60 THEN 'standard'
               ELSE 'observation' END AS tier
FROM scored s
