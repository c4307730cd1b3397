WITH entries AS (
    SELECT customer_id, 'viewed' AS kind, product_id::TEXT AS entry, event_time AS moment
    FROM storefront_events WHERE event_type = 'product_view'
    UNION ALL
    SELECT customer_id, 'searched', lower(trim(search_text, ' ')), event_time
    FROM storefront_events WHERE event_type = 'search'
    UNION ALL
    SELECT customer_id, 'ordered', order_number, created_at FROM shop_orders
)
SELECT customer_id, kind,
       (row_number() OVER (PARTITION BY customer_id, kind ORDER BY max(moment) DESC, entry))::INT AS position,
       entry, max(moment) AS last_at
FROM entries WHERE customer_id IS NOT NULL AND entry <> '' GROUP BY customer_id, kind, entry QUALIFY position <= 10
