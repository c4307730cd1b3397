WITH legacy AS (
    SELECT image ->> 'sku' AS sku, try_cast(image ->> 'qty' AS DECIMAL(22, 4)) AS quantity
    FROM {{legacy_changes}} WHERE source_table = 'stock_item'
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY ts_ms DESC, record_id DESC) = 1 AND op <> 'd'
), platform AS (
    SELECT sku, coalesce(sum(quantity_available), 0)::DECIMAL(22, 4) AS quantity, 1 AS n
    FROM products LEFT JOIN inventory USING (product_id) GROUP BY product_id, sku
)
SELECT coalesce(l.sku, p.sku) AS sku,
       CASE WHEN count(p.n) = 0 THEN 'legacy_only' WHEN count(l.n) = 0 THEN 'platform_only' ELSE 'differs' END
           AS finding,
       max(l.quantity) AS legacy_quantity, max(p.quantity) AS platform_quantity
FROM (SELECT *, count(*) AS n FROM legacy GROUP BY ALL) l
FULL JOIN platform p ON p.sku = l.sku AND p.quantity = l.quantity
WHERE l.n IS DISTINCT FROM p.n GROUP BY 1
