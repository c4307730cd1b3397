WITH totals AS (
    SELECT order_id, total_amount, buyer_currency, created_at, count(line_id) AS line_count,
           coalesce(sum(l.tax_amount), 0) AS tax,
           round(coalesce(sum(total_price - coalesce(l.discount_amount, 0)), 0) + tax
                 + coalesce(shipping_amount, 0))::DECIMAL(28, 2) AS expected_total
    FROM shop_orders LEFT JOIN order_lines l USING (order_id)
    GROUP BY order_id, total_amount, buyer_currency, created_at, shipping_amount
), rated AS (
    SELECT *, (SELECT (rule_value * 10000)::HUGEINT FROM {{active_rules}}
               WHERE rule_type = 'exchange' AND code = buyer_currency AND rule_value > 0
                 AND effective_from <= created_at AND created_at < ends
               ORDER BY effective_from DESC, rule_id DESC LIMIT 1) AS rate
    FROM totals
)
SELECT order_id, expected_total, (total_amount - expected_total)::DECIMAL(28, 2) AS difference,
       CASE WHEN line_count = 0 THEN 'no_lines' WHEN difference = 0 THEN 'ok' WHEN difference = tax THEN 'double_tax'
            ELSE 'mismatch' END AS finding,
       if(buyer_currency = 'VND', expected_total,
          (sign(expected_total) * ((2000000 * abs(expected_total)::HUGEINT + rate) // (2 * rate)))::DECIMAL(26, 0)
              * 0.01
       )::DECIMAL(28, 2) AS buyer_total
FROM rated
