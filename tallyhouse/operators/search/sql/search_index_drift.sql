WITH indexed AS (
    SELECT fields[1] AS sku, arg_max(amount, record_id) AS indexed_price FROM {{csv_lines}}
    WHERE feed = 'index_dump' AND len(fields) = 2 AND list_count(fields) = 2 AND amount IS NOT NULL GROUP BY ALL
)
SELECT sku, CASE WHEN indexed_price IS NULL THEN 'missing' WHEN product_id IS NULL THEN 'orphan' ELSE 'stale_price' END
           AS finding, indexed_price, list_price
FROM indexed FULL JOIN {{live_products}} USING (sku) WHERE (indexed_price = list_price) IS NOT true
