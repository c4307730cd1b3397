WITH earned AS (
    SELECT warehouse_id, product_id, sum(total_price - coalesce(l.discount_amount, 0))::DECIMAL(28, 2) AS revenue
    FROM order_lines l JOIN {{placed_orders}} USING (order_id) WHERE warehouse_id IS NOT NULL
    GROUP BY ALL HAVING revenue > 0
)
SELECT *, row_number() OVER ranked AS position, sum(revenue) OVER ranked / sum(revenue) OVER site AS cumulative_share,
       CASE WHEN 100 * (sum(revenue) OVER ranked - revenue) < 80 * sum(revenue) OVER site THEN 'A'
            WHEN 100 * (sum(revenue) OVER ranked - revenue) < 95 * sum(revenue) OVER site THEN 'B' ELSE 'C' END
                AS abc_class
FROM earned WINDOW site AS (PARTITION BY warehouse_id), ranked AS (site ORDER BY revenue DESC, product_id)
