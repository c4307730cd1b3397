WITH attempts AS (
    SELECT * FROM service_events WHERE topic = 'payment'
    QUALIFY row_number() OVER (PARTITION BY entity_key ORDER BY event_time, event_id) = 1
), counted AS (
    SELECT *, (SELECT count(*) FROM attempts b
               WHERE b.customer_id = a.customer_id AND b.event_time >= a.event_time - INTERVAL 24 HOUR
                 AND (b.event_time, b.event_id) < (a.event_time, a.event_id)) AS recent_attempts
    FROM attempts a
)
SELECT entity_key, recent_attempts, recent_attempts > 10 AS high_velocity,
       coalesce(amount > 250000000, false) AS high_amount,
       coalesce(ship_to.country IN ('XB', 'XC'), false) AS risky_country,
       40 * high_velocity::INT + 40 * high_amount::INT + 30 * risky_country::INT AS risk_score,
       risk_score > 50 AS blocked
FROM counted LEFT JOIN shop_orders USING (order_id) WHERE risk_score > 0
