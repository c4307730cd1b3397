WITH sent AS (
    SELECT 'price_drop' AS alert_type, customer_id, product_id, alerted_at FROM {{alerted_drops}}
    UNION ALL
    SELECT 'back_in_stock', * FROM {{alerted_restocks}}
), followed AS (
    SELECT *, EXISTS (SELECT 1 FROM {{placed_orders}} o JOIN order_lines l USING (order_id)
                      WHERE o.customer_id = s.customer_id AND l.product_id = s.product_id AND created_at > alerted_at
                        AND created_at <= alerted_at + INTERVAL 7 DAY) AS bought
    FROM sent s
)
SELECT alert_type, date_trunc('month', alerted_at)::DATE AS month, count(*) AS alerts,
       count(DISTINCT customer_id) AS customers, count(*) FILTER (bought) AS converted,
       avg(bought::INT) AS conversion_rate
FROM followed GROUP BY ALL
