WITH checked AS (
    SELECT review_id, customer_id, product_id, r.created_at, s.status = 'active' AND deleted_at IS NULL AS good,
           (SELECT max(delivered_at) FROM shop_orders o JOIN order_lines l USING (order_id)
            WHERE o.customer_id = r.customer_id AND l.product_id = r.product_id AND delivered_at <= r.created_at)
               AS delivered_at
    FROM reviews r LEFT JOIN shoppers s USING (customer_id)
), refused AS (
    SELECT *, CASE WHEN good IS NOT true THEN 'bad_account' WHEN delivered_at IS NULL THEN 'not_delivered'
                   WHEN delivered_at < created_at - INTERVAL 90 DAY THEN 'too_late' END AS refusal
    FROM checked
)
SELECT review_id, delivered_at, coalesce(refusal, if(row_number() OVER (
           PARTITION BY customer_id, product_id, refusal ORDER BY created_at, review_id) = 1, 'eligible', 'duplicate'))
       AS verdict
FROM refused
