WITH batches AS (
    SELECT *, quantity_available - quantity_reserved AS free,
           sum(free) OVER (PARTITION BY product_id, warehouse_id ORDER BY expiry_date NULLS LAST, inventory_id) AS upto
    FROM inventory WHERE free > 0 AND coalesce(expiry_date >= DATE '2025-07-01', true)
)
SELECT line_id, if(served, row_number() OVER (PARTITION BY line_id ORDER BY upto), 0)::INT AS draw_number, inventory_id,
       if(served, least(upto, taken + quantity) - greatest(upto - free, taken), 0)::BIGINT AS units
FROM {{served_queue}} q LEFT JOIN batches b
  ON served AND b.product_id = q.product_id AND b.warehouse_id = q.warehouse_id
 AND upto > taken AND upto - free < taken + quantity
