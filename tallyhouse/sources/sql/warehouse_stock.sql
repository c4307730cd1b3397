SELECT product_id, warehouse_id, sum(quantity_available::BIGINT - quantity_reserved)::BIGINT AS stock
FROM inventory GROUP BY ALL
