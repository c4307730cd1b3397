WITH batched AS (
    SELECT *, (dense_rank() OVER (PARTITION BY warehouse_id
                                  ORDER BY shipping_type IS DISTINCT FROM 'express', created_at, order_id) + 19) // 20
              AS batch_number
    FROM order_lines JOIN shop_orders USING (order_id)
    WHERE warehouse_id IS NOT NULL AND lower(status) IN ('confirmed', 'processing')
), bins AS (
    SELECT warehouse_id, product_id, min(bin_location) AS bin_location FROM inventory GROUP BY ALL
)
SELECT warehouse_id, batch_number, product_id,
       (row_number() OVER (PARTITION BY warehouse_id, batch_number ORDER BY bin_location NULLS LAST, product_id))::INT
           AS pick_number,
       bin_location, sum(quantity)::BIGINT AS units, count(DISTINCT order_id) AS orders
FROM batched LEFT JOIN bins USING (warehouse_id, product_id)
GROUP BY warehouse_id, batch_number, product_id, bin_location
