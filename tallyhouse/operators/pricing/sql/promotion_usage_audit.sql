SELECT rule_id, order_id, row_number() OVER (PARTITION BY rule_id ORDER BY created_at, order_id) AS use_number,
       CASE WHEN customer_id IS NOT NULL
            THEN row_number() OVER (PARTITION BY rule_id, customer_id ORDER BY created_at, order_id) END
           AS customer_use_number,
       coalesce(use_number > total_limit, false) AS over_total,
       coalesce(customer_use_number > customer_limit, false) AS over_customer
FROM {{coupon_uses}} WHERE lower(status) <> 'cancelled' QUALIFY over_total OR over_customer
