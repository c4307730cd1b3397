WITH pairs AS (
    SELECT line_id, date_trunc('month', completed_at)::DATE AS month, coalesce(r.country, 'all') AS country,
           coalesce(r.province, 'all') AS province, code, rule_value AS tax_rate, operation,
           (total_price - coalesce(l.discount_amount, 0))::DECIMAL(28, 2) AS base
    FROM order_lines l JOIN shop_orders o USING (order_id) LEFT JOIN products USING (product_id)
    LEFT JOIN shoppers s USING (customer_id)
    JOIN {{active_rules}} r ON rule_type = 'tax' AND effective_from <= o.created_at AND o.created_at < ends
    WHERE completed_at IS NOT NULL AND operation IN ('exclusive', 'inclusive', 'compound') AND rule_value >= 0
      AND (r.country IS NULL OR r.country = ship_to.country) AND (r.province IS NULL OR r.province = ship_to.province)
      AND (r.postcode IS NULL OR r.postcode = ship_to.postcode)
      AND (product_types IS NULL OR list_contains(product_types, product_type))
      AND (r.customer_group IS NULL OR r.customer_group = s.customer_group)
), taxed AS (
    SELECT *, (abs(base) * tax_rate * 1000000)::HUGEINT AS n, ((1 + tax_rate) * 1000000)::HUGEINT AS d,
           CASE operation WHEN 'exclusive' THEN round(base * tax_rate)
                WHEN 'inclusive' THEN sign(base) * ((2 * n + d) // (2 * d))
                ELSE round((base + sum(if(operation = 'exclusive', round(base * tax_rate), 0))
                                   OVER (PARTITION BY line_id))::DECIMAL(28, 2) * tax_rate) END AS tax
    FROM pairs
)
SELECT month, country, province, code, tax_rate, sum(base)::DECIMAL(28, 2) AS taxable_amount,
       sum(tax)::DECIMAL(28, 2) AS tax_collected
FROM taxed GROUP BY ALL
