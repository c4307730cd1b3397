SELECT event_time::DATE AS day, count(*) FILTER (event_type = 'purchase') AS orders,
       coalesce(sum(amount) FILTER (event_type = 'purchase'), 0)::DECIMAL(28, 2) AS gmv,
       count(*) FILTER (event_type = 'page_view') AS page_views, count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) FILTER (event_type = 'purchase') / nullif(sessions, 0) AS conversion_rate
FROM {{distinct_storefront}} GROUP BY day
