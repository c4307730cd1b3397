WITH items(dataset, moment, action) AS (
    SELECT 'storefront_events', event_time, if(event_time < DATE '2025-07-01' - 90, 'drop', 'keep')
    FROM storefront_events
    UNION ALL SELECT 'service_events', event_time, if(event_time < DATE '2024-07-01', 'drop', 'keep')
    FROM service_events
    UNION ALL SELECT 'shop_orders', created_at, if(created_at < DATE '2023-07-01', 'archive', 'keep') FROM shop_orders
    UNION ALL SELECT 'carts', min(event_time),
                     if(min(event_time) < DATE '2025-06-01' AND NOT bool_or(event_type = 'purchase'), 'drop', 'keep')
              FROM storefront_events WHERE cart_id IS NOT NULL GROUP BY cart_id
)
SELECT dataset, date_trunc('month', moment)::DATE AS month, action, count(*) AS item_count, min(moment) AS oldest,
       max(moment) AS newest
FROM items GROUP BY ALL
