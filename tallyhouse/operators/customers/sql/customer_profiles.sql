WITH used AS (
    SELECT * FROM {{placed_orders}} WHERE created_at < DATE '2025-07-01'
), spend AS (
    SELECT customer_id, category_id, sum(total_price) AS spent
    FROM used JOIN order_lines USING (order_id) JOIN products USING (product_id)
    WHERE category_id IS NOT NULL GROUP BY ALL
), favourites AS (
    SELECT customer_id, list(category_id ORDER BY spent DESC, category_id)[:3] AS categories FROM spend GROUP BY ALL
)
SELECT customer_id, count(order_id) AS orders, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_spent,
       avg(total_amount) AS avg_order_value, max(o.created_at) AS last_order_at,
       (DATE '2025-07-01' - last_order_at::DATE)::INT AS idle_days,
       count(*) FILTER (o.created_at >= DATE '2025-06-01') AS recent_orders, recent_orders >= 5 AS frequent,
       coalesce(categories, []) AS preferred_categories
FROM shoppers LEFT JOIN used o USING (customer_id) LEFT JOIN favourites USING (customer_id)
WHERE deleted_at IS NULL GROUP BY customer_id, categories
