WITH profiles AS (
    SELECT customer_id, MAP {'email': email, 'customer_group': customer_group} AS texts,
           MAP {'total_orders': count(order_id), 'total_spent': coalesce(sum(total_amount), 0)::DECIMAL(28, 2),
                'idle_days': DATE '2025-07-01' - max(o.created_at)::DATE} AS numbers
    FROM shoppers LEFT JOIN (SELECT * FROM {{placed_orders}} WHERE created_at < DATE '2025-07-01') o USING (customer_id)
    WHERE deleted_at IS NULL GROUP BY customer_id, email, customer_group
), rules AS (
    SELECT * FROM commerce_rules
    WHERE rule_type = 'segment' AND is_active AND effective_from <= DATE '2025-07-01'
      AND coalesce(effective_to > DATE '2025-07-01', true)
)
SELECT customer_id, code AS segment, sum(priority)::BIGINT AS score,
       (row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, code))::INT AS position
FROM profiles JOIN rules ON CASE operation
    WHEN 'gt' THEN numbers[field_name] > rule_value WHEN 'lt' THEN numbers[field_name] < rule_value
    WHEN 'eq' THEN numbers[field_name] = rule_value WHEN 'contains' THEN contains(texts[field_name], rule_text) END
GROUP BY customer_id, code HAVING score > 0 QUALIFY position <= 2
