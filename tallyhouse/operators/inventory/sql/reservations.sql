WITH past AS (
    SELECT * FROM service_events WHERE topic = 'reservation' AND event_time < DATE '2025-07-01'
    QUALIFY row_number() OVER (PARTITION BY entity_key, replace(status, 'cancelled', 'fulfilled')
                               ORDER BY event_time, event_id) = 1
)
SELECT a.*, c.status AS closed_as, c.event_time AS closed_at,
       a.event_time + to_minutes(CASE a.method WHEN 'bank_transfer' THEN 30 WHEN 'e_wallet' THEN 30
                                      WHEN 'credit_card' THEN 60 WHEN 'installment' THEN 120 ELSE 15 END) AS deadline
FROM past a LEFT JOIN past c ON c.entity_key = a.entity_key AND c.status IN ('fulfilled', 'cancelled')
WHERE a.status = 'active'
