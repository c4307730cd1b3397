WITH disputed AS (
    SELECT line_id FROM service_events
    WHERE topic = 'return' AND status = 'requested' AND entity_key NOT IN (
        SELECT entity_key FROM service_events WHERE topic = 'return' AND status IN ('rejected', 'completed'))
), ledger AS (
    SELECT seller_code, total_price, net,
           CASE WHEN line_id IN (SELECT line_id FROM disputed) THEN 'held'
                WHEN completed_at <= DATE '2025-06-24' THEN 'matured' ELSE 'pending' END AS state
    FROM {{commissioned_lines}} JOIN shop_orders USING (order_id)
    WHERE seller_code IS NOT NULL AND completed_at IS NOT NULL
), fines AS (
    SELECT seller_code, sum(amount) AS fined FROM {{distinct_service}} WHERE topic = 'penalty' GROUP BY ALL
)
SELECT seller_code, sum(total_price)::DECIMAL(28, 2) AS gross,
       sum(if(state = 'matured', net, 0))::DECIMAL(28, 2) AS matured,
       sum(if(state = 'pending', net, 0))::DECIMAL(28, 2) AS pending,
       sum(if(state = 'held', net, 0))::DECIMAL(28, 2) AS held,
       coalesce(fined, 0)::DECIMAL(28, 2) AS penalties, greatest(matured - penalties, 0)::DECIMAL(28, 2) AS payable
FROM ledger LEFT JOIN fines USING (seller_code) GROUP BY seller_code, fined
