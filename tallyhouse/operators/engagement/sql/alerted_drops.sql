WITH drops AS (
    SELECT event_id, event_time, product_id, amount AS new_price,
           lag(amount) OVER (PARTITION BY product_id ORDER BY event_time, event_id) AS old_price
    FROM {{distinct_service}} WHERE topic = 'price' AND amount > 0 QUALIFY new_price <= 0.95 * old_price::DECIMAL(28, 2)
)
SELECT customer_id, event_id, product_id, old_price, new_price, event_time AS alerted_at
FROM {{wishlist_watches}} JOIN drops USING (product_id) WHERE event_time > since
QUALIFY coalesce(new_price < min(new_price) OVER (PARTITION BY customer_id, product_id ORDER BY event_time, event_id
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
