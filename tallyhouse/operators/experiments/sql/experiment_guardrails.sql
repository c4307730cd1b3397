WITH hours AS (
    SELECT v.experiment, v.variant, date_trunc('hour', event_time::TIMESTAMP) AS hour_start, count(*) AS events,
           count(*) FILTER (event_type = 'error') AS errors,
           count(*) FILTER (event_type = 'payment_failed') AS failures,
           nullif(count(*) FILTER (event_type = 'payment_initiated'), 0) AS payments,
           list(latency_ms ORDER BY latency_ms NULLS LAST)[(95 * count(latency_ms) + 99) // 100] AS p95_ms
    FROM {{session_variants}} v JOIN {{distinct_storefront}} USING (session_id) GROUP BY 1, 2, 3
)
SELECT v.experiment, v.variant, v.hour_start, v.errors / v.events AS error_rate,
       v.failures / v.payments AS payment_failure_rate, v.p95_ms,
       CASE WHEN v.variant = 'A' THEN 'control'
            WHEN v.errors * a.events > 2 * a.errors * v.events OR v.p95_ms - a.p95_ms > 200 THEN 'stop'
            WHEN 100 * (v.failures * a.payments - a.failures * v.payments) > v.payments * a.payments THEN 'pause'
            ELSE 'continue' END AS action
FROM hours v LEFT JOIN hours a ON a.experiment = v.experiment AND a.hour_start = v.hour_start AND a.variant = 'A'
