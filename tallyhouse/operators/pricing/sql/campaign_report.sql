WITH campaigns AS (
    SELECT campaign, coalesce(sum(budget), 0) AS funds, epoch_us(min(effective_from)) AS starts,
           epoch_us(max(coalesce(effective_to, TIMESTAMPTZ '2025-07-01 00:00:00+00'))) AS ends
    FROM commerce_rules WHERE rule_type = 'promotion' AND campaign IS NOT NULL GROUP BY ALL
), used AS (
    SELECT campaign, order_id, customer_id, total_amount, discount_amount, count(*) AS n
    FROM {{coupon_uses}} WHERE lower(status) <> 'cancelled' GROUP BY ALL
), uplifts AS (
    SELECT campaign, coalesce(sum(total_amount) FILTER (epoch_us(created_at) >= starts), 0)
                     / nullif(sum(total_amount) FILTER (epoch_us(created_at) < starts), 0) - 1 AS uplift
    FROM campaigns JOIN {{placed_orders}} ON epoch_us(created_at) >= 2 * starts - ends AND epoch_us(created_at) < ends
    GROUP BY campaign
)
SELECT campaign, coalesce(sum(n), 0)::BIGINT AS uses, count(order_id) AS orders,
       count(DISTINCT customer_id) AS customers,
       coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS gmv,
       coalesce(sum(discount_amount), 0)::DECIMAL(28, 2) AS voucher_cost,
       (funds - voucher_cost)::DECIMAL(28, 2) AS budget_left, uplift
FROM campaigns LEFT JOIN used USING (campaign) LEFT JOIN uplifts USING (campaign) GROUP BY campaign, funds, uplift
