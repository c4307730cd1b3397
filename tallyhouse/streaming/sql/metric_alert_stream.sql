WITH happened AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, event_time::TIMESTAMP) AS window_start, event_type AS kind, amount,
           result_count
    FROM {{distinct_storefront}}
    UNION ALL
    SELECT time_bucket(INTERVAL 15 MINUTE, event_time::TIMESTAMP), topic || '.' || status, amount, NULL
    FROM {{distinct_service}}
), windows AS (
    SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 15 MINUTE)) AS window_start
    FROM happened
), rates AS (
    SELECT window_start, coalesce(sum(amount) FILTER (kind = 'order.pending'), 0) AS gmv,
           avg((kind = 'payment.failed')::INT) FILTER (kind IN ('payment.failed', 'payment.captured')) AS payments,
           avg((kind = 'order.failed')::INT) FILTER (kind IN ('order.failed', 'order.pending')) AS orders,
           avg((result_count IS NOT DISTINCT FROM 0)::INT) FILTER (kind = 'search') AS searches,
           1 - count(*) FILTER (kind = 'purchase') / nullif(count(*) FILTER (kind = 'checkout_started'), 0)
               AS left_behind
    FROM windows LEFT JOIN happened USING (window_start) GROUP BY window_start
), compared AS (
    SELECT *, lag(gmv) OVER w AS old_gmv, lag(left_behind) OVER w AS old_left FROM rates
    WINDOW w AS (ORDER BY window_start)
), measures AS (
    SELECT window_start,
           unnest(['gmv_drop', 'payment_failures', 'order_errors', 'empty_searches', 'abandonment_spike']) AS alert,
           unnest([if(old_gmv > 0, 1 - gmv / old_gmv, NULL), payments, orders, searches,
                   if(old_left > 0, left_behind / old_left - 1, NULL)]) AS measure,
           unnest([0.3, 0.05, 0.01, 0.2, 0.2]) AS threshold
    FROM compared
)
SELECT window_start, alert, measure FROM measures WHERE measure - threshold > 1e-13
