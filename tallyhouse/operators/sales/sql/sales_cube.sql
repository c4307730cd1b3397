WITH facts AS (
    SELECT year(o.created_at)::TEXT AS y, coalesce(category_id::TEXT, 'unknown') AS c, coalesce(brand, 'unknown') AS b,
           coalesce(l.seller_code, 'unknown') AS s, total_price - coalesce(l.discount_amount, 0) AS net, quantity,
           order_id
    FROM order_lines l JOIN {{placed_orders}} o USING (order_id) LEFT JOIN products USING (product_id)
), cells AS (
    SELECT grouping(y, c, b, s)::INT AS level, coalesce(y, 'all') AS year, coalesce(c, 'all') AS category,
           coalesce(b, 'all') AS brand, coalesce(s, 'all') AS seller, sum(net)::DECIMAL(28, 2) AS revenue,
           sum(quantity)::BIGINT AS units, count(DISTINCT order_id) AS orders
    FROM facts GROUP BY CUBE (y, c, b, s) HAVING count(*) > 0
)
SELECT *, 100 * revenue / nullif((SELECT sum(net) FROM facts), 0) AS percentage,
       CASE WHEN row_number() OVER w <= 10 THEN row_number() OVER w END::INT AS top_rank
FROM cells WINDOW w AS (PARTITION BY level ORDER BY revenue DESC, year, category, brand, seller)
