WITH usable AS (
    SELECT * FROM prices WHERE is_active AND currency = 'VND' AND sku IS NULL AND effective_from <= DATE '2025-07-01'
      AND coalesce(effective_to > DATE '2025-07-01', true)
    QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY effective_from DESC, price_id DESC) = 1
)
SELECT s.*, base_price, sale_price,
       max(base_price) FILTER (p.warehouse_id IS NULL) OVER (PARTITION BY s.product_id) AS global_price
FROM {{warehouse_stock}} s JOIN usable p ON p.product_id = s.product_id
    AND coalesce(p.warehouse_id = s.warehouse_id, true)
QUALIFY row_number() OVER (PARTITION BY s.product_id, s.warehouse_id ORDER BY p.warehouse_id NULLS LAST) = 1
