-- The queue of open lines, walked one line at a time, with the units taken before each and whether it is served.
WITH RECURSIVE queue AS (
    SELECT line_id, product_id, warehouse_id, quantity,
           row_number() OVER (PARTITION BY product_id, warehouse_id
                              ORDER BY shipping_type IS DISTINCT FROM 'express', created_at, line_id) AS n,
           (SELECT coalesce(sum(greatest(quantity_available - quantity_reserved, 0)), 0) FROM inventory i
            WHERE i.product_id = l.product_id AND i.warehouse_id = l.warehouse_id
              AND coalesce(expiry_date >= DATE '2025-07-01', true)) AS stock
    FROM order_lines l JOIN shop_orders USING (order_id)
    WHERE quantity > 0 AND warehouse_id IS NOT NULL AND lower(status) IN ('confirmed', 'processing')
), walked AS (
    SELECT *, 0::BIGINT AS taken, quantity <= stock AS served FROM queue WHERE n = 1
    UNION ALL
    SELECT q.*, w.taken + if(w.served, w.quantity, 0) AS used, used + q.quantity <= q.stock
    FROM walked w JOIN queue q ON q.product_id = w.product_id AND q.warehouse_id = w.warehouse_id AND q.n = w.n + 1
)
SELECT * FROM walked
