WITH counted AS (
    SELECT date_trunc('month', created_at)::DATE AS month, lower(status) AS status, count(*) AS orders,
           sum(total_amount)::DECIMAL(28, 2) AS amount
    FROM shop_orders GROUP BY ALL
)
SELECT c.*, c.amount / c.orders AS avg_order_value,
       100 * c.orders / sum(c.orders) OVER (PARTITION BY c.month) AS percentage, c.orders / p.orders - 1 AS growth
FROM counted c LEFT JOIN counted p ON p.status = c.status AND p.month + INTERVAL 1 MONTH = c.month
