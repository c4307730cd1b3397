WITH requests AS (
    SELECT * FROM {{first_service_events}} WHERE topic = 'return' AND status = 'requested'
), counted AS (
    SELECT *,
           (SELECT count(*) FROM requests e WHERE e.customer_id = r.customer_id AND e.event_time < r.event_time)
               AS earlier_returns,
           (SELECT count(*) FROM requests e WHERE e.customer_id = r.customer_id AND e.event_time < r.event_time
              AND e.event_time >= r.event_time - INTERVAL 30 DAY) AS recent_returns,
           (SELECT count(*) FROM shop_orders o WHERE o.customer_id = r.customer_id AND created_at < event_time)
               AS earlier_orders
    FROM requests r
)
SELECT entity_key, earlier_returns, recent_returns, earlier_orders,
       if(earlier_returns > 0.3 * earlier_orders, 35, 0) + if(recent_returns >= 2, 30, 0)
       + if(total_amount > 5000000, 20, 0) + if(reason <> 'changed_mind', 0, 15) AS risk_score,
       risk_score >= 50 AS needs_review
FROM counted LEFT JOIN shop_orders USING (order_id)
