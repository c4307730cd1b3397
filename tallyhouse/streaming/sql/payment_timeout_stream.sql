WITH placed AS (
    SELECT order_id, event_time AS placed_at, method FROM service_events
    WHERE topic = 'order' AND status = 'pending' AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time, event_id) = 1
)
SELECT o.order_id, placed_at, min(event_time) AS paid_at,
       CASE WHEN paid_at IS NOT NULL THEN 'paid' WHEN placed_at <= DATE '2025-06-30' THEN 'expired' ELSE 'waiting' END
           AS outcome
FROM placed o LEFT JOIN service_events p ON p.order_id = o.order_id AND topic = 'payment' AND status = 'captured'
 AND event_time BETWEEN placed_at AND placed_at + INTERVAL 24 HOUR
WHERE o.method IS DISTINCT FROM 'cod' GROUP BY o.order_id, placed_at
