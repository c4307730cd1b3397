WITH figures AS (
    SELECT product_id, list_price::DECIMAL(28, 2) AS listed, cost_price::DECIMAL(28, 2) * 1.10 AS lowest,
           (SELECT coalesce(sum(quantity_available - quantity_reserved), 0) FROM inventory i
            WHERE i.product_id = p.product_id)::BIGINT AS stock,
           (SELECT coalesce(sum(quantity), 0) FROM order_lines l JOIN {{placed_orders}} o USING (order_id)
            WHERE l.product_id = p.product_id AND o.created_at >= DATE '2025-06-01'
              AND o.created_at < DATE '2025-07-01')::BIGINT AS demand
    FROM {{live_products}} p WHERE list_price IS NOT NULL
), banded AS (
    SELECT *, CASE WHEN stock > 0 AND demand > stock THEN 'surge'
                   WHEN stock BETWEEN 1 AND 10 AND demand = 0 THEN 'clearance' ELSE 'normal' END AS band,
           listed * CASE band WHEN 'surge' THEN 1.10 WHEN 'clearance' THEN 0.85 ELSE 1 END AS adjusted
    FROM figures
)
SELECT product_id, stock, demand, band, round(greatest(adjusted, lowest))::DECIMAL(18, 2) AS new_price,
       coalesce(lowest > adjusted, false) AS floored
FROM banded
