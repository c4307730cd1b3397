WITH entries AS (
    SELECT created_at AS moment, total_amount FROM {{placed_orders}}
    UNION ALL BY NAME
    SELECT created_at AS moment, round(revenue * rate) AS earned
    FROM {{commissioned_lines}} JOIN {{placed_orders}} USING (order_id)
    UNION ALL BY NAME
    SELECT event_time AS moment, amount FROM {{distinct_service}} e LEFT JOIN shop_orders o USING (order_id)
    WHERE topic = 'payment' AND e.status = 'refunded' AND lower(o.status) IS DISTINCT FROM 'cancelled'
)
SELECT grain, date_trunc(grain, moment::TIMESTAMP)::DATE AS period_start, count(total_amount) AS orders,
       coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS gmv, avg(total_amount) AS avg_order_value,
       coalesce(sum(earned), 0)::DECIMAL(28, 2) AS commission, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS refunds,
       (gmv - refunds)::DECIMAL(28, 2) AS net_revenue, refunds / nullif(gmv, 0) AS refund_rate
FROM (SELECT *, unnest(['day', 'month']) AS grain FROM entries) GROUP BY grain, period_start
