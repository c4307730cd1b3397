WITH accepted AS (
    SELECT order_id, status, event_time AS entered_at,
           list_position(['pending', 'confirmed', 'processing', 'shipped', 'delivered', 'completed', 'cancelled',
                          'refunded'], status) AS place, least(place, 6) AS level
    FROM {{distinct_service}} WHERE topic = 'order' AND order_id IS NOT NULL AND place IS NOT NULL
    QUALIFY level > coalesce(max(level) OVER (PARTITION BY order_id ORDER BY event_time, event_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
)
SELECT order_id, status, entered_at,
       (epoch_us(lead(entered_at) OVER (PARTITION BY order_id ORDER BY level)) - epoch_us(entered_at)) / 1e6
           AS seconds_in_status,
       seconds_in_status IS NULL AS is_current
FROM accepted
