WITH spans AS (
    SELECT span_days, TIMESTAMP '2025-07-01' AS ends, ends - to_days(span_days) AS starts,
           starts - to_days(span_days) AS earlier
    FROM (VALUES (1), (7), (30), (90), (365)) v(span_days)
), sales AS (
    SELECT span_days, coalesce(sum(total_amount) FILTER (created_at >= starts), 0) AS revenue,
           count(*) FILTER (created_at >= starts) AS orders,
           count(DISTINCT customer_id) FILTER (created_at >= starts) AS customers,
           sum(total_amount) FILTER (created_at < starts) AS old_revenue,
           count(*) FILTER (created_at < starts) AS old_orders,
           count(DISTINCT customer_id) FILTER (created_at < starts) AS old_customers
    FROM spans LEFT JOIN {{placed_orders}} ON created_at >= earlier AND created_at < ends GROUP BY span_days
), margins AS (
    SELECT span_days,
           1 - sum(quantity * cost_price) / nullif(sum(total_price - coalesce(l.discount_amount, 0)), 0) AS gross_margin
    FROM spans JOIN {{placed_orders}} o ON o.created_at >= starts AND o.created_at < ends
    JOIN order_lines l USING (order_id) JOIN products USING (product_id)
    WHERE cost_price IS NOT NULL GROUP BY span_days
), conversion AS (
    SELECT span_days, count(DISTINCT session_id) FILTER (event_type = 'purchase')
                      / nullif(count(DISTINCT session_id), 0) AS conversion_rate
    FROM spans JOIN storefront_events ON event_time >= starts AND event_time < ends GROUP BY span_days
)
SELECT span_days, revenue::DECIMAL(28, 2) AS revenue, orders, customers, revenue / nullif(orders, 0) AS avg_order_value,
       revenue / span_days AS avg_daily_revenue, revenue / nullif(old_revenue, 0) - 1 AS revenue_growth,
       orders / nullif(old_orders, 0) - 1 AS order_growth, customers / nullif(old_customers, 0) - 1 AS customer_growth,
       gross_margin, conversion_rate
FROM sales LEFT JOIN margins USING (span_days) LEFT JOIN conversion USING (span_days)
