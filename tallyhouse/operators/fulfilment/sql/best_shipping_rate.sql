WITH parcels AS (
    SELECT order_id, o.created_at, ship_to, sum(quantity::BIGINT * coalesce(weight_grams, 500))::BIGINT AS grams,
           unnest(['cheapest', 'fastest']) AS goal
    FROM order_lines JOIN {{placed_orders}} o USING (order_id) LEFT JOIN products USING (product_id) GROUP BY 1, 2, 3
)
SELECT order_id, goal, grams, code AS carrier, rule_value AS fee, transit_days
FROM parcels LEFT JOIN (SELECT * FROM {{active_rules}}
WHERE rule_type = 'shipping' AND rule_value + transit_days IS NOT NULL)
  ON effective_from <= created_at AND created_at < ends AND (country IS NULL OR country = ship_to.country)
 AND (province IS NULL OR province = ship_to.province)
 AND coalesce(grams >= min_value, true) AND coalesce(grams <= max_value, true)
QUALIFY row_number() OVER (
    PARTITION BY order_id, goal ORDER BY if(goal = 'fastest', transit_days, 0), rule_value, transit_days, rule_id) = 1
