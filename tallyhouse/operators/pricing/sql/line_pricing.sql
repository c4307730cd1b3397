WITH RECURSIVE priced AS (
    SELECT line_id, quantity, product_type, customer_group AS buyer_group, o.created_at, price_id,
           quantity * least(base_price, sale_price)::DECIMAL(28, 2) AS start_total
    FROM order_lines l JOIN shop_orders o USING (order_id) LEFT JOIN products USING (product_id)
    LEFT JOIN shoppers USING (customer_id)
    LEFT JOIN prices p ON p.product_id = l.product_id AND currency = 'VND' AND is_active
     AND effective_from <= o.created_at AND coalesce(o.created_at < effective_to, true)
     AND (p.sku IS NULL OR p.sku = l.sku) AND (p.warehouse_id IS NULL OR p.warehouse_id = l.warehouse_id)
    QUALIFY row_number() OVER (
        PARTITION BY line_id ORDER BY p.sku IS NULL, p.warehouse_id IS NULL, effective_from DESC, price_id DESC) = 1
), steps AS (
    SELECT line_id, operation, rule_value, row_number() OVER (PARTITION BY line_id ORDER BY priority DESC, rule_id) AS n
    FROM priced JOIN {{active_rules}} ON rule_type = 'price' AND effective_from <= created_at AND created_at < ends
    WHERE price_id IS NOT NULL AND operation IN ('percent_off', 'amount_off') AND rule_value IS NOT NULL
      AND coalesce(quantity >= min_value, true) AND coalesce(quantity <= max_value, true)
      AND (product_types IS NULL OR list_contains(product_types, product_type))
      AND (customer_group IS NULL OR customer_group = buyer_group)
), folded AS (
    SELECT line_id, 0 AS n, start_total::DECIMAL(28, 2) AS amount FROM priced
    UNION ALL
    SELECT f.line_id, f.n + 1,
           greatest(round(if(operation = 'percent_off', amount * (100 - rule_value) * 0.01, amount - rule_value)), 0)
    FROM folded f JOIN steps s ON s.line_id = f.line_id AND s.n = f.n + 1
)
SELECT line_id, price_id, start_total::DECIMAL(28, 2) AS start_total, arg_max(amount, n) AS final_total
FROM priced JOIN folded USING (line_id) GROUP BY ALL
