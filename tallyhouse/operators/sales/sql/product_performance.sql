WITH sales AS (
    SELECT product_id, sum(total_price - coalesce(l.discount_amount, 0)) AS revenue, sum(quantity) AS units,
           count(DISTINCT order_id) AS orders
    FROM order_lines l JOIN {{placed_orders}} USING (order_id)
    WHERE created_at >= DATE '2025-07-01' - 90 AND created_at < DATE '2025-07-01' GROUP BY ALL
), traffic AS (
    SELECT product_id, count(*) FILTER (event_type = 'product_view') AS views,
           count(*) FILTER (event_type = 'add_to_cart') AS cart_adds
    FROM {{distinct_storefront}} WHERE event_time >= DATE '2025-07-01' - 90 AND event_time < DATE '2025-07-01'
    GROUP BY ALL
), stock AS (
    SELECT product_id, sum(quantity_available - quantity_reserved) AS stock FROM inventory GROUP BY ALL
), figures AS (
    SELECT product_id, coalesce(revenue, 0)::DECIMAL(28, 2) AS revenue, coalesce(units, 0)::BIGINT AS units,
           coalesce(orders, 0) AS orders, coalesce(views, 0) AS views, coalesce(cart_adds, 0) AS cart_adds,
           coalesce(stock, 0)::BIGINT AS stock, cost_price
    FROM products LEFT JOIN sales USING (product_id) LEFT JOIN traffic USING (product_id)
    LEFT JOIN stock USING (product_id) WHERE deleted_at IS NULL
)
SELECT * EXCLUDE (cost_price), orders / nullif(views, 0) AS conversion_rate,
       units / nullif(max(units) OVER (), 0) AS popularity,
       (revenue - units * cost_price) / nullif(revenue, 0) AS margin,
       CASE WHEN revenue > 0 AND row_number() OVER w <= 100 THEN row_number() OVER w END::INT AS top_rank
FROM figures WINDOW w AS (ORDER BY revenue DESC, product_id)
