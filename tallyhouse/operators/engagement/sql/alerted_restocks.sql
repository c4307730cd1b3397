WITH RECURSIVE restocks AS MATERIALIZED (
    SELECT product_id, event_time FROM {{distinct_service}}
    WHERE topic = 'stock' AND inventory_id IS NOT NULL AND product_id IS NOT NULL AND free_stock IS NOT NULL
    QUALIFY free_stock > 0 AND lag(free_stock) OVER (PARTITION BY inventory_id ORDER BY event_time, event_id) <= 0
), alerts AS (
    SELECT customer_id, product_id, min(event_time) AS alerted_at
    FROM {{wishlist_watches}} JOIN shoppers USING (customer_id) JOIN restocks USING (product_id)
    WHERE (email_opt_in OR push_opt_in) AND deleted_at IS NULL AND event_time > since GROUP BY ALL
    UNION ALL
    SELECT customer_id, product_id, min(event_time) FROM alerts JOIN restocks USING (product_id)
    WHERE event_time >= alerted_at + INTERVAL 72 HOUR GROUP BY ALL
)
SELECT * FROM alerts
