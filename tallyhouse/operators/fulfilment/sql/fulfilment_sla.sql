WITH timed AS (
    SELECT date_trunc('month', created_at)::DATE AS month, coalesce(shipping_type, 'unknown') AS shipping_type,
           shipped_at,
           epoch_us(coalesce(shipped_at, TIMESTAMPTZ '2025-07-01 00:00:00+00')) - epoch_us(created_at) AS taken,
           3600000000 * CASE shipping_type WHEN 'express' THEN 2 WHEN 'bulk' THEN 48 WHEN 'international' THEN 72
                             ELSE 24 END AS allowed
    FROM {{placed_orders}}
)
SELECT month, shipping_type, count(*) AS orders, orders - count(shipped_at) AS pending,
       count(shipped_at) / orders AS fulfilment_rate, avg(taken) FILTER (shipped_at IS NOT NULL) / 3.6e9 AS avg_hours,
       count(*) FILTER (taken > allowed) AS breached,
       count(*) FILTER (shipped_at IS NULL AND taken BETWEEN 0.8 * allowed AND allowed) AS warned,
       1 - breached / orders AS compliance
FROM timed GROUP BY month, shipping_type
