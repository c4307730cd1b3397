WITH held AS (
    SELECT warehouse_id::TEXT AS site, coalesce(product_type, 'unknown') AS kind, cost_price,
           coalesce(demand, 0) AS sold,
           sum(quantity_available) AS available, sum(quantity_reserved) AS promised, available - promised AS free,
           sum(quantity_available * unit_cost::DECIMAL(28, 2)) AS worth, sum(reorder_point) AS reorder_at
    FROM inventory LEFT JOIN products USING (product_id) LEFT JOIN {{quarter_demand}} USING (warehouse_id, product_id)
    GROUP BY warehouse_id, product_id, product_type, cost_price, demand
)
SELECT (grouping(site) + grouping(kind))::INT AS level, coalesce(site, 'all') AS warehouse,
       coalesce(kind, 'all') AS product_type, count(*) AS holdings, sum(available)::BIGINT AS units,
       sum(promised)::BIGINT AS reserved, coalesce(sum(worth), 0)::DECIMAL(28, 2) AS stock_value,
       count(*) FILTER (free <= 0) AS out_of_stock, count(*) FILTER (free > 0 AND free <= reorder_at) AS low_stock,
       count(*) FILTER (free > 0 AND sold = 0) AS slow_movers,
       coalesce(sum(sold * cost_price), 0) / nullif(stock_value, 0) AS turnover,
       90 * sum(free) / nullif(sum(sold), 0) AS days_of_supply
FROM held GROUP BY ROLLUP (site, kind) HAVING count(*) > 0
