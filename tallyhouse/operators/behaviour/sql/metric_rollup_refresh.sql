SELECT grain, date_trunc(grain, event_time::TIMESTAMP) AS period_start, count(*) AS events,
       count(DISTINCT session_id) AS sessions, count(DISTINCT customer_id) AS users,
       count(*) FILTER (event_type = 'page_view') AS page_views, count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(amount) FILTER (event_type = 'purchase'), 0)::DECIMAL(28, 2) AS revenue
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM {{distinct_storefront}})
GROUP BY ALL
