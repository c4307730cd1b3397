WITH labelled AS (
    SELECT phrase, unnest(['category', 'brand', 'price', 'rating']) AS facet,
           unnest([category_id::TEXT, brand,
                   CASE WHEN list_price < 500000 THEN '0-500' WHEN list_price < 1000000 THEN '500-1000'
                        WHEN list_price < 2000000 THEN '1000-2000' WHEN list_price >= 2000000 THEN '2000+' END,
                   CASE WHEN rating < 3 THEN '0-3' WHEN rating < 4 THEN '3-4' WHEN rating >= 4 THEN '4-5' END]) AS label
    FROM {{name_hits}} JOIN products USING (product_id) LEFT JOIN {{approved_ratings}} USING (product_id)
)
SELECT phrase, facet, coalesce(label, 'unknown') AS facet_value, count(*) AS hits FROM labelled GROUP BY ALL
