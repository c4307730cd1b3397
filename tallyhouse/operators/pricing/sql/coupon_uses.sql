SELECT o.*, r.*
FROM (SELECT *, unnest(list_distinct(coupon_codes)) AS coupon FROM shop_orders) o JOIN {{active_rules}} r
  ON rule_type = 'promotion' AND code = coupon AND effective_from <= created_at AND created_at < ends
