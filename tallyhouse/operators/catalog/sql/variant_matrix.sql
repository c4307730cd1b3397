WITH RECURSIVE built AS (
    SELECT product_id, sku AS variant_sku, []::TEXT[] AS choices,
           coalesce([c FOR c IN [list_distinct(o.choices) FOR o IN variant_options] IF len(c) > 0], []) AS remaining
    FROM products WHERE deleted_at IS NULL
    UNION ALL
    SELECT product_id, variant_sku || '-' || upper(choice), list_append(choices, choice), remaining[2:]
    FROM (SELECT *, unnest(remaining[1]) AS choice FROM built)
)
SELECT product_id, choices, variant_sku FROM built WHERE len(remaining) = 0
