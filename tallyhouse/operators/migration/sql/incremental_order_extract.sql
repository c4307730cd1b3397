SELECT order_id, CASE WHEN updated_at < DATE '2025-05-01' THEN 1 WHEN updated_at < DATE '2025-06-01' THEN 2 ELSE 3 END
           AS run_number,
       lower(status) AS status, total_amount, updated_at,
       coalesce(list(struct_pack(line_id, product_id, quantity, total_price) ORDER BY line_id)
                FILTER (line_id IS NOT NULL), []) AS lines
FROM shop_orders LEFT JOIN order_lines USING (order_id) GROUP BY order_id, status, total_amount, updated_at
