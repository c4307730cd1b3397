WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time) + INTERVAL 30 MINUTE
               AS opens
    FROM {{distinct_storefront}} WHERE customer_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY event_time) AS visit FROM marked
)
SELECT customer_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
       coalesce(sum(amount) FILTER (event_type = 'purchase'), 0)::DECIMAL(28, 2) AS revenue,
       CASE WHEN bool_or(event_type = 'purchase') THEN 'converted'
            WHEN bool_or(event_type IN ('add_to_cart', 'checkout_started')) THEN 'abandoned' ELSE 'browsed' END
                AS outcome
FROM numbered GROUP BY customer_id, visit
