WITH active AS (
    SELECT *, dense_rank() OVER (ORDER BY product_id, sku, warehouse_id, currency) AS scope FROM prices WHERE is_active
), moments AS (
    SELECT DISTINCT scope, product_id, sku, warehouse_id, currency, unnest([effective_from, effective_to]) AS valid_from
    FROM active
), winners AS (
    SELECT m.*, price_id, least(base_price, sale_price) AS price
    FROM moments m LEFT JOIN active p
      ON p.scope = m.scope AND effective_from <= valid_from AND coalesce(valid_from < effective_to, true)
    WHERE valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY m.scope, valid_from ORDER BY effective_from DESC, price_id DESC) = 1
), changes AS (
    SELECT * FROM winners QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY scope ORDER BY valid_from)
), spans AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY scope ORDER BY valid_from) AS valid_to FROM changes
)
SELECT product_id, sku, warehouse_id, currency, valid_from, valid_to, price_id, price,
       lag(price) OVER (PARTITION BY scope ORDER BY valid_from) AS previous_price,
       (price - previous_price)::DECIMAL(28, 2) AS change
FROM spans WHERE price IS NOT NULL
