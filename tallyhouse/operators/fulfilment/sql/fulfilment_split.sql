WITH parts AS (
    SELECT order_id, (row_number() OVER (w ORDER BY warehouse_id NULLS LAST))::INT AS fulfilment_number, warehouse_id,
           sum(quantity)::BIGINT AS units, sum(total_price)::DECIMAL(28, 2) AS goods_value, count(*) OVER w AS n,
           (sum(goods_value) OVER w * 100)::HUGEINT AS whole,
           if(payment_method = 'cod', total_amount * 100, 0)::HUGEINT AS cents,
           cents * (goods_value * 100)::HUGEINT AS part
    FROM order_lines JOIN {{placed_orders}} USING (order_id)
    GROUP BY order_id, warehouse_id, payment_method, total_amount WINDOW w AS (PARTITION BY order_id)
), shares AS (
    SELECT *, if(whole = 0, if(fulfilment_number = 1, cents, 0),
                 sign(part) * sign(whole) * ((2 * abs(part) + abs(whole)) // (2 * abs(whole)))) AS share
    FROM parts
)
SELECT order_id, fulfilment_number, warehouse_id, units, goods_value,
       (if(fulfilment_number < n, share, cents + share - sum(share) OVER (PARTITION BY order_id))::DECIMAL(20, 0)
        * 0.01)::DECIMAL(18, 2) AS cod_amount
FROM shares
