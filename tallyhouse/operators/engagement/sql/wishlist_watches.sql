SELECT customer_id, product_id, min(event_time) AS since FROM storefront_events
WHERE event_type = 'wishlist_add' AND customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
