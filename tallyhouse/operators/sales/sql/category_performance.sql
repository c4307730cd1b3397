WITH members AS (
    SELECT ancestor_id, p.*
    FROM products p JOIN {{tree_walks}} w ON w.node_id = category_id
    JOIN tree_nodes n ON n.node_id = ancestor_id WHERE kind = 'category'
), stock AS (
    SELECT product_id, sum(quantity_available - quantity_reserved) AS stock FROM inventory GROUP BY ALL
), stockouts AS (
    SELECT ancestor_id, avg((coalesce(stock, 0) <= 0)::INT) AS stockout_rate
    FROM members LEFT JOIN stock USING (product_id) WHERE status = 'active' AND deleted_at IS NULL GROUP BY ALL
), sold AS (
    SELECT ancestor_id, date_trunc('month', o.created_at)::DATE AS month, order_id, quantity * cost_price AS cost,
           total_price - coalesce(l.discount_amount, 0) AS net
    FROM order_lines l JOIN {{placed_orders}} o USING (order_id) JOIN members USING (product_id)
)
SELECT ancestor_id AS category_id, month, sum(net)::DECIMAL(28, 2) AS gmv, count(DISTINCT order_id) AS orders,
       1 - sum(cost) / nullif(sum(net) FILTER (cost IS NOT NULL), 0) AS margin, stockout_rate
FROM sold LEFT JOIN stockouts USING (ancestor_id) GROUP BY ALL
