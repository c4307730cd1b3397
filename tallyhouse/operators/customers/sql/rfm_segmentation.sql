WITH buyers AS (
    SELECT customer_id, (DATE '2025-07-01' - max(o.created_at)::DATE)::INT AS recency_days, count(*) AS frequency,
           sum(total_amount)::DECIMAL(28, 2) AS spend, segment AS label
    FROM {{placed_orders}} o JOIN shoppers USING (customer_id)
    WHERE o.created_at >= DATE '2024-07-01' AND o.created_at < DATE '2025-07-01' GROUP BY customer_id, segment
), scored AS (
    SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r,
           (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f,
           (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m
    FROM buyers
)
SELECT * EXCLUDE (label),
       CASE WHEN least(r, f, m) >= 4 THEN 'Champions' WHEN least(r, f) >= 3 THEN 'Loyal Customers'
            WHEN r >= 4 AND f = 1 THEN 'New Customers' WHEN r >= 4 AND f >= 2 AND m <= 2 THEN 'Potential Loyalists'
            WHEN r <= 2 AND f >= 3 THEN 'At-Risk Customers' WHEN r = 1 AND f = 1 THEN 'Lost Customers'
            ELSE 'Other' END AS segment,
       label IS DISTINCT FROM segment AS changed
FROM scored
