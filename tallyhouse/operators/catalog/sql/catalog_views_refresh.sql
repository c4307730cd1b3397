SELECT category_id, n.name AS category_name, count(*) AS product_count, avg(list_price) AS avg_price,
       min(list_price) AS min_price, max(list_price) AS max_price
FROM {{live_products}} LEFT JOIN tree_nodes n ON node_id = category_id GROUP BY ALL
