WITH completed AS (
    SELECT order_id, customer_id, coalesce(sum(total_amount) OVER (
               PARTITION BY customer_id ORDER BY epoch_us(completed_at)
               RANGE BETWEEN 365 * 86400000000 PRECEDING AND 1 PRECEDING), 0)::DECIMAL(28, 2) AS prior_spend,
           1 + (prior_spend >= 5000000)::INT + (prior_spend >= 15000000)::INT + (prior_spend >= 50000000)::INT AS level
    FROM shop_orders WHERE customer_id IS NOT NULL AND completed_at IS NOT NULL
), goods AS (
    SELECT order_id, sum((100 * (total_price - coalesce(discount_amount, 0)))::HUGEINT
                         * CASE product_type WHEN 'electronics' THEN 20 WHEN 'fashion' THEN 15 WHEN 'books' THEN 12
                                ELSE 10 END) AS thousandths
    FROM order_lines LEFT JOIN products USING (product_id) GROUP BY ALL
)
SELECT order_id, customer_id, prior_spend, ['Bronze', 'Silver', 'Gold', 'Platinum'][level] AS tier,
       greatest(thousandths * [10, 12, 15, 20][level] // 10000000, 0)::BIGINT AS points
FROM completed LEFT JOIN goods USING (order_id)
