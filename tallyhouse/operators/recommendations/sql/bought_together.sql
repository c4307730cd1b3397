WITH items AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM order_lines JOIN {{placed_orders}} USING (order_id) GROUP BY order_id, product_id
)
SELECT a.product_id, (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INT
           AS position,
       b.product_id AS other_product_id, count(*) AS together, together / a.baskets AS confidence,
       confidence * (SELECT count(DISTINCT order_id) FROM items) / b.baskets AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING count(*) >= 2 QUALIFY position <= 10
