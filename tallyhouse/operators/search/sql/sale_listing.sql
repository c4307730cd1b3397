WITH offers AS (
    SELECT *, unnest(['price_asc', 'price_desc', 'newest', 'rating', 'popularity']) AS sort_by,
           unnest([sale_price, -sale_price, -epoch_us(created_at), -rating, -review_count]) AS sort_key
    FROM {{live_products}} JOIN {{priced_stock}} USING (product_id) LEFT JOIN {{approved_ratings}} USING (product_id)
    WHERE stock > 0 AND sale_price < base_price AND category_id IS NOT NULL
)
SELECT warehouse_id, category_id, sort_by,
       (row_number() OVER (PARTITION BY warehouse_id, category_id, sort_by ORDER BY sort_key NULLS LAST,
       product_id))::INT
           AS position, product_id, sale_price
FROM offers QUALIFY position <= 20
