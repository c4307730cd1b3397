WITH checks(check_name, checked, failed) AS (
    SELECT 'missing_session', count(*), count(*) - count(session_id) FROM storefront_events
    UNION ALL SELECT 'repeated_event', count(*), count(*) - count(DISTINCT event_id) FROM storefront_events
    UNION ALL SELECT 'unknown_viewed_product', count(*), count(e.product_id) - count(p.product_id)
              FROM storefront_events e LEFT JOIN products p USING (product_id)
    UNION ALL SELECT 'late_service_event', count(*), count(*) FILTER (received_at > event_time + INTERVAL 24 HOUR)
              FROM service_events
    UNION ALL SELECT 'unknown_event_order', count(*), count(e.order_id) - count(o.order_id)
              FROM service_events e LEFT JOIN shop_orders o USING (order_id)
    UNION ALL SELECT 'order_without_lines', count(*),
    count(*) FILTER (order_id NOT IN (SELECT order_id FROM order_lines))
              FROM shop_orders
    UNION ALL SELECT 'unknown_customer', count(*), count(o.customer_id) - count(s.customer_id)
              FROM shop_orders o LEFT JOIN shoppers s USING (customer_id)
    UNION ALL SELECT 'stale_open_order', count(*), count(*) FILTER (
                  lower(status) IN ('pending', 'confirmed', 'processing') AND updated_at < DATE '2025-06-01')
              FROM shop_orders
    UNION ALL SELECT 'unknown_line_product', count(*), count(*) - count(p.product_id)
              FROM order_lines LEFT JOIN products p USING (product_id)
    UNION ALL SELECT 'bad_line_total', count(*), count(*) FILTER (quantity < 1 OR total_price <> quantity * unit_price)
              FROM order_lines
    UNION ALL SELECT 'repeated_email', count(*), count(*) - count(DISTINCT lower(email)) FROM shoppers
    UNION ALL SELECT 'negative_stock', count(*), count(*) FILTER (quantity_available < quantity_reserved) FROM inventory
)
SELECT *, failed = 0 AS passed FROM checks
