WITH incoming AS (
    SELECT product_id, warehouse_id, list(lead_time_days ORDER BY lead_time_days NULLS LAST) AS waits
    FROM (SELECT *, unnest(range(quantity_on_order)) FROM inventory) GROUP BY ALL
), waiting AS (
    SELECT *, (sum(quantity) OVER (PARTITION BY product_id, warehouse_id ORDER BY n) - quantity)::BIGINT AS ahead
    FROM {{served_queue}} WHERE NOT served
)
SELECT line_id, product_id, warehouse_id, least(quantity, greatest(len(waits) - ahead, 0)) AS promised,
       quantity - promised AS uncovered, CASE WHEN promised > 0 THEN waits[ahead + promised] END AS wait_days
FROM waiting LEFT JOIN incoming USING (product_id, warehouse_id)
