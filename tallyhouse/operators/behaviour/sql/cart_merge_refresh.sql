WITH adds AS (
    SELECT *, coalesce(a.customer_id, (
               SELECT l.customer_id FROM storefront_events l
               WHERE l.session_id = a.session_id AND l.event_type = 'login' AND l.customer_id IS NOT NULL
               ORDER BY l.event_time, l.event_id LIMIT 1)) AS owner
    FROM {{distinct_storefront}} a
    WHERE event_type = 'add_to_cart' AND event_time >= DATE '2025-06-01' AND product_id IS NOT NULL
      AND cart_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM storefront_events p WHERE p.cart_id = a.cart_id AND p.event_type = 'purchase')
), items AS (
    SELECT owner AS customer_id, product_id, least(sum(coalesce(quantity, 1)), 99)::BIGINT AS quantity,
           bool_or(adds.customer_id IS NULL) AS from_guest, last(amount ORDER BY event_time, event_id) AS cart_price
    FROM adds WHERE owner IS NOT NULL GROUP BY owner, product_id
), stock AS (
    SELECT product_id, sum(quantity_available - quantity_reserved) AS stock FROM inventory GROUP BY ALL
)
SELECT items.*, list_price AS current_price,
       CASE WHEN status IS DISTINCT FROM 'active' OR deleted_at IS NOT NULL OR list_price IS NULL THEN 'removed'
            WHEN coalesce(stock, 0) < quantity THEN 'unavailable'
            WHEN cart_price IS DISTINCT FROM list_price THEN 'repriced' ELSE 'unchanged' END AS state
FROM items LEFT JOIN products USING (product_id) LEFT JOIN stock USING (product_id)
