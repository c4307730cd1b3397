SELECT product_id, sku, p.name, brand, n.name AS category_name,
       coalesce(max(global_price), arg_min(base_price, warehouse_id)) AS price, sum(s.stock)::BIGINT AS stock,
       list(struct_pack(warehouse_id, in_stock := s.stock > 0, quantity := s.stock, base_price := base_price,
                        sale_price := sale_price) ORDER BY warehouse_id) AS warehouse_stock,
       coalesce(review_count, 0) AS review_count, rating
FROM {{live_products}} p JOIN {{priced_stock}} s USING (product_id) LEFT JOIN {{approved_ratings}} USING (product_id)
LEFT JOIN tree_nodes n ON node_id = category_id GROUP BY ALL
