WITH moved AS (
    SELECT inventory_id, event_time, event_id,
           (sum(coalesce(quantity, 0) * if(status = 'in', 1, -1))
            OVER (PARTITION BY inventory_id ORDER BY event_time, event_id))::BIGINT AS level
    FROM {{distinct_service}} WHERE topic = 'stock' AND status IN ('in', 'out') AND inventory_id IS NOT NULL
)
SELECT inventory_id, count(*) AS movements, last(level ORDER BY event_time, event_id) AS balance,
       min(level) AS lowest_balance, min(event_time) FILTER (level < 0) AS first_negative_at,
       quantity_available - balance AS drift
FROM moved LEFT JOIN inventory USING (inventory_id) GROUP BY inventory_id, quantity_available
