WITH past AS (
    SELECT * FROM service_events WHERE event_time < '2025-07-01'
), facts AS (
    SELECT o.order_id, lower(o.status) AS state, delivered_at, updated_at,
           min(event_time) FILTER (topic = 'payment' AND e.status = 'authorized') AS authorized,
           min(event_time) FILTER (topic = 'payment' AND e.status = 'captured') AS captured,
           min(event_time) FILTER (topic = 'payment' AND e.status = 'refunded') AS refunded,
           min(event_time) FILTER (topic = 'shipment') AS moved,
           min(event_time) FILTER (topic = 'shipment' AND e.status = 'delivered') AS arrived
    FROM shop_orders o LEFT JOIN past e USING (order_id) GROUP BY ALL
), disputed AS (
    SELECT order_id FROM past WHERE topic = 'return'
    GROUP BY order_id, entity_key HAVING NOT bool_or(status IN ('rejected', 'completed'))
)
SELECT order_id, if(order_id IN (FROM disputed), 'hold', 'complete') AS action, delivered_at AS since
FROM facts WHERE state = 'delivered' AND delivered_at <= '2025-06-24'
UNION ALL
SELECT order_id, 'mark_delivered', arrived FROM facts WHERE state = 'shipped' AND arrived IS NOT NULL
UNION ALL
SELECT order_id, 'poll_carrier', updated_at FROM facts
WHERE state = 'shipped' AND arrived IS NULL AND updated_at < '2025-06-30 23:00:00'
UNION ALL
SELECT order_id, 'capture', authorized FROM facts
WHERE state IN ('shipped', 'delivered', 'completed') AND authorized IS NOT NULL AND captured IS NULL
UNION ALL
SELECT order_id, 'refund', captured FROM facts WHERE state = 'cancelled' AND captured IS NOT NULL AND refunded IS NULL
UNION ALL
SELECT order_id, 'recall', moved FROM facts WHERE state = 'cancelled' AND moved IS NOT NULL
