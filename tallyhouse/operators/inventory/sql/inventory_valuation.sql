WITH units AS (
    SELECT inventory_id, event_time, event_id, amount, unnest(range(quantity)) AS unit
    FROM {{distinct_service}} WHERE topic = 'stock' AND status = 'in' AND quantity > 0 AND amount IS NOT NULL
), costed AS (
    SELECT inventory_id, list(amount ORDER BY event_time, event_id) AS costs FROM units GROUP BY ALL
)
SELECT inventory_id, least(quantity_available, coalesce(len(costs), 0)) AS valued_units,
       quantity_available - valued_units AS unvalued_units,
       coalesce(list_sum(costs[-valued_units:]), 0)::DECIMAL(28, 2) AS fifo_value,
       coalesce(list_sum(costs[:valued_units]), 0)::DECIMAL(28, 2) AS lifo_value,
       coalesce((sign(list_sum(costs)) * ((abs(list_sum(costs) * 200)::HUGEINT * valued_units + len(costs))
                                          // (2 * len(costs))))::DECIMAL(26, 0) * 0.01, 0)::DECIMAL(28, 2)
                                              AS average_value,
       coalesce(costs[-1] * valued_units, 0)::DECIMAL(28, 2) AS latest_value
FROM inventory LEFT JOIN costed USING (inventory_id) WHERE quantity_available > 0
