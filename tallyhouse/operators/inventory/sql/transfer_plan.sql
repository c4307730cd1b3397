WITH levels AS (
    SELECT product_id, warehouse_id, greatest(stock, 0) AS held, sum(held) OVER w AS overall, count(*) OVER w AS n
    FROM {{warehouse_stock}} WINDOW w AS (PARTITION BY product_id)
), units AS (
    SELECT *, held * n > overall AS gives, (abs(held * n - overall) // n)::BIGINT AS gap, unnest(range(gap)) AS unit
    FROM levels WHERE 10 * held * n > 12 * overall OR 10 * held * n < 8 * overall
), queued AS (
    SELECT *, row_number() OVER (PARTITION BY product_id, gives ORDER BY gap DESC, warehouse_id, unit) AS turn
    FROM units
)
SELECT product_id, g.warehouse_id AS from_warehouse_id, t.warehouse_id AS to_warehouse_id, count(*) AS quantity
FROM queued g JOIN queued t USING (product_id, turn) WHERE g.gives AND NOT t.gives GROUP BY ALL
