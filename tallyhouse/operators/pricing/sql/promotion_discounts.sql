WITH covered AS (
    SELECT order_id, rule_id, sum(total_price) AS worth, min(unit_price)::DECIMAL(28, 2) AS cheapest,
           sum(floor(quantity / (abs(rule_value) + 1))::INT * unit_price::DECIMAL(28, 2)) AS free_goods, goods
    FROM {{coupon_uses}} u LEFT JOIN shoppers s USING (customer_id)
    JOIN (SELECT *, sum(total_price) OVER (PARTITION BY order_id) AS goods FROM order_lines) USING (order_id)
    LEFT JOIN products USING (product_id)
    WHERE (u.customer_group IS NULL OR u.customer_group = s.customer_group) AND coalesce(min_value <= goods, true)
      AND (product_types IS NULL OR list_contains(product_types, product_type))
    GROUP BY order_id, rule_id, goods
), reached AS (
    SELECT *, row_number() OVER w AS n, coalesce(is_stackable, false) AS stacks,
           least(round(CASE WHEN coalesce(rule_value < 0, true) THEN 0
                            WHEN operation = 'percent_off' THEN worth::DECIMAL(28, 2) * rule_value * 0.01
                            WHEN operation = 'amount_off' THEN rule_value
                            WHEN operation = 'buy_x_get_one' THEN free_goods::DECIMAL(28, 2)
                            WHEN operation = 'cheapest_percent' THEN cheapest * rule_value * 0.01
                            ELSE 0 END)::DECIMAL(28, 2), max_discount) AS amount
    FROM covered JOIN commerce_rules USING (rule_id) WINDOW w AS (PARTITION BY order_id ORDER BY priority DESC, rule_id)
    QUALIFY bool_or(stop_processing) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NOT true
), applied AS (
    SELECT * FROM reached
    QUALIFY stacks OR row_number() OVER (PARTITION BY order_id, stacks ORDER BY amount DESC, n) = 1
)
SELECT order_id, list(rule_id ORDER BY n) AS rule_ids, least(sum(amount), goods)::DECIMAL(28, 2) AS discount,
       coalesce(bool_or(operation = 'free_shipping'), false) AS free_shipping
FROM applied GROUP BY order_id, goods
