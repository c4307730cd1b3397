WITH sales AS (
    SELECT grain, date_trunc(grain, created_at::TIMESTAMP) AS period_start, sum(total_amount) AS revenue,
           count(*) AS orders, count(DISTINCT customer_id) AS customers
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM {{placed_orders}})
    GROUP BY ALL
), periods AS (
    SELECT grain, unnest(generate_series(min(period_start), max(period_start), ('1 ' || grain)::INTERVAL))
               AS period_start
    FROM sales GROUP BY grain
), filled AS (
    SELECT grain, period_start::DATE AS period_start, coalesce(revenue, 0)::DECIMAL(28, 2) AS revenue,
           coalesce(orders, 0) AS orders, coalesce(customers, 0) AS customers
    FROM periods LEFT JOIN sales USING (grain, period_start)
)
SELECT *, revenue / nullif(orders, 0) AS avg_order_value,
       revenue / nullif(lag(revenue) OVER w, 0) - 1 AS revenue_growth,
       orders / nullif(lag(orders) OVER w, 0) - 1 AS order_growth
FROM filled WINDOW w AS (PARTITION BY grain ORDER BY period_start)
