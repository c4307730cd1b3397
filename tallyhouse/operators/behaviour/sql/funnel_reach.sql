WITH sessions AS (
    SELECT min(event_time)::DATE AS day, list(event_type) AS types
    FROM storefront_events WHERE session_id IS NOT NULL GROUP BY session_id
), staged AS (
    SELECT *, unnest(['page_view', 'product_view', 'add_to_cart', 'checkout_started', 'purchase']) AS stage
    FROM sessions
)
SELECT day, stage, count(*) FILTER (list_contains(types, stage)) AS sessions,
       sessions / nullif(count(*) FILTER (list_contains(types, 'page_view')), 0) AS rate
FROM staged GROUP BY day, stage
