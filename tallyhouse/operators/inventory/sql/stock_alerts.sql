WITH batches AS (
    SELECT *, quantity_available::BIGINT - quantity_reserved AS free_stock,
           unnest(['low_stock', 'overstock', 'expiring']) AS alert_type
    FROM inventory
)
SELECT inventory_id, alert_type, product_id, warehouse_id, free_stock,
       CASE WHEN alert_type <> 'low_stock' THEN NULL WHEN free_stock <= 0 THEN 'critical'
            WHEN free_stock <= reorder_point / 4 THEN 'high' WHEN free_stock <= reorder_point / 2 THEN 'medium'
            ELSE 'low' END AS priority
FROM batches
WHERE CASE alert_type WHEN 'low_stock' THEN free_stock <= reorder_point
           WHEN 'overstock' THEN quantity_available > max_stock_level
           ELSE quantity_available > 0 AND expiry_date <= DATE '2025-07-31' END
