-- The words of each searchable field of the live products.
WITH texts AS (
    SELECT product_id, unnest(['name', 'description', 'brand', 'category']) AS field,
           unnest([p.name, description, brand, n.name]) AS text
    FROM {{live_products}} p LEFT JOIN tree_nodes n ON node_id = category_id
)
SELECT product_id, field, regexp_extract_all(replace(strip_accents(lower(text)), 'đ', 'd'), '[\pL\pN]+') AS held
FROM texts WHERE len(held) > 0
