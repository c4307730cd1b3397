WITH checked AS (
    SELECT record_id, CASE WHEN len(fields) = 4 THEN fields[1] END AS sku, amount,
           CASE WHEN len(fields) IS DISTINCT FROM 4 THEN 'bad_line' WHEN fields[1] IS NULL THEN 'missing_sku'
                WHEN fields[2] IS NULL THEN 'missing_name'
                WHEN amount IS NULL OR amount <= 0 OR amount > 1000000000 THEN 'bad_price' END AS error
    FROM {{csv_lines}} WHERE feed = 'catalog' AND body IS DISTINCT FROM 'sku,name,brand,amount'
), winners AS (
    SELECT sku, max(record_id) AS winner, arg_max(amount, record_id) AS price FROM checked WHERE error IS NULL
    GROUP BY ALL
)
SELECT record_id, sku,
       CASE WHEN error IS NOT NULL THEN 'rejected' WHEN record_id <> winner THEN 'superseded'
            WHEN product_id IS NULL THEN 'created' ELSE 'updated' END AS outcome,
       error, coalesce(price, list_price) AS stored_price
FROM checked LEFT JOIN winners USING (sku) LEFT JOIN products USING (sku)
