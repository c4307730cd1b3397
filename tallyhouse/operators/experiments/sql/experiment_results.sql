WITH visits AS (
    SELECT session_id, bool_or(event_type = 'purchase')::INT AS bought, bool_or(event_type = 'error')::INT AS failed,
           (count(*) FILTER (event_type <> 'exposure') <= 1)::INT AS bounced,
           sum(amount) FILTER (event_type = 'purchase') AS paid,
           count(amount) FILTER (event_type = 'purchase') AS orders
    FROM {{distinct_storefront}} GROUP BY session_id
), variants AS (
    SELECT experiment, variant, count(*) AS sessions, avg(bought) AS conversion_rate, avg(failed) AS error_rate,
           avg(bounced) AS bounce_rate, sum(paid) / nullif(sum(orders), 0) AS avg_order_value, sum(bought) AS buyers,
           max(max(last_day)) OVER w - min(min(first_day)) OVER w + 1 AS days
    FROM {{session_variants}} JOIN visits USING (session_id) GROUP BY experiment, variant
    WINDOW w AS (PARTITION BY experiment)
), tested AS (
    SELECT v.*, a.sessions AS control_sessions, (v.buyers + a.buyers) / (v.sessions + a.sessions) AS pooled,
           (v.conversion_rate - a.conversion_rate)
           / nullif(sqrt(pooled * (1 - pooled) * (1 / v.sessions + 1 / a.sessions)), 0) AS z
    FROM variants v LEFT JOIN variants a ON a.experiment = v.experiment AND a.variant = 'A' AND v.variant <> 'A'
)
SELECT experiment, variant, sessions, conversion_rate, error_rate, bounce_rate, avg_order_value, z,
       days::INT AS runtime_days,
       CASE WHEN variant = 'A' THEN 'control'
            WHEN abs(z) > 1.96 AND days >= 14 AND least(sessions, control_sessions) >= 10000 THEN 'winner_declared'
            WHEN days > 28 THEN 'inconclusive' ELSE 'running' END AS verdict
FROM tested
