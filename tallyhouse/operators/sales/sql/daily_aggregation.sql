WITH created AS (
    SELECT created_at::DATE AS day, count(*) AS orders, count(*) FILTER (lower(status) = 'cancelled') AS cancelled
    FROM shop_orders GROUP BY ALL
), sold AS (
    SELECT created_at::DATE AS day, sum(total_amount) AS revenue, count(DISTINCT customer_id) AS buyers
    FROM {{placed_orders}} GROUP BY ALL
), goods AS (
    SELECT created_at::DATE AS day, sum(quantity) AS units, count(DISTINCT product_id) AS products_sold
    FROM {{placed_orders}} JOIN order_lines USING (order_id) GROUP BY ALL
), shipped AS (
    SELECT shipped_at::DATE AS day, count(*) AS shipped_orders,
           avg((epoch_us(shipped_at) - epoch_us(created_at)) / 3.6e9) AS avg_ship_hours
    FROM shop_orders WHERE shipped_at IS NOT NULL GROUP BY ALL
), joined AS (
    SELECT created_at::DATE AS day, count(*) AS new_customers FROM shoppers GROUP BY ALL
), traffic AS (
    SELECT event_time::DATE AS day, count(DISTINCT session_id) AS sessions,
           count(*) FILTER (event_type = 'search') AS searches,
           count(*) FILTER (event_type = 'search' AND result_count = 0) AS empty_searches
    FROM {{distinct_storefront}} GROUP BY day HAVING sessions + searches > 0
), after_sales AS (
    SELECT event_time::DATE AS day, count(*) FILTER (topic = 'return') AS return_requests,
           count(*) FILTER (topic = 'payment') AS refunds
    FROM {{distinct_service}}
    WHERE topic = 'return' AND status = 'requested' OR topic = 'payment' AND status = 'refunded' GROUP BY ALL
)
SELECT day, coalesce(orders, 0) AS orders, coalesce(cancelled, 0) AS cancelled_orders,
       coalesce(revenue, 0)::DECIMAL(28, 2) AS revenue, coalesce(buyers, 0) AS buyers,
       coalesce(units, 0)::BIGINT AS units,
       coalesce(products_sold, 0) AS products_sold, coalesce(shipped_orders, 0) AS shipped_orders, avg_ship_hours,
       coalesce(new_customers, 0) AS new_customers, coalesce(sessions, 0) AS sessions,
       coalesce(searches, 0) AS searches,
       coalesce(empty_searches, 0) AS empty_searches, coalesce(return_requests, 0) AS return_requests,
       coalesce(refunds, 0) AS refunds
FROM created FULL JOIN sold USING (day) FULL JOIN goods USING (day) FULL JOIN shipped USING (day)
FULL JOIN joined USING (day) FULL JOIN traffic USING (day) FULL JOIN after_sales USING (day)
