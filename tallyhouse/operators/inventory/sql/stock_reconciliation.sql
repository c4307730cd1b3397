WITH live AS (
    SELECT inventory_id, sum(quantity) AS units FROM {{reservations}}
    WHERE closed_at IS NULL AND deadline > DATE '2025-07-01' GROUP BY ALL
), booked AS (
    SELECT *, sum(coalesce(quantity, 0) * CASE status WHEN 'in' THEN 1 WHEN 'out' THEN -1 ELSE 0 END)
              OVER (PARTITION BY inventory_id ORDER BY event_time, event_id) AS book
    FROM {{distinct_service}} WHERE topic = 'stock' AND event_time < DATE '2025-07-01'
), counts AS (
    SELECT inventory_id, coalesce(quantity, 0) AS counted, book FROM booked WHERE status = 'counted'
    QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT inventory_id, coalesce(units, 0)::BIGINT AS live_reserved, quantity_reserved - live_reserved AS reserved_drift,
       counted, (counted - book)::BIGINT AS count_difference
FROM inventory LEFT JOIN live USING (inventory_id) LEFT JOIN counts USING (inventory_id)
