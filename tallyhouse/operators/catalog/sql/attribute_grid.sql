WITH entries AS (
    SELECT product_id, unnest(attributes) AS a FROM products
), grid AS (
    SELECT product_id, max(a.value_text) FILTER (a.code = 'color') AS color,
           max(a.value_text) FILTER (a.code = 'material') AS material,
           max(a.value_number) FILTER (a.code = 'warranty_months') AS warranty_months,
           max(a.value_boolean) FILTER (a.code = 'waterproof') AS waterproof
    FROM products LEFT JOIN entries USING (product_id) WHERE deleted_at IS NULL GROUP BY ALL
)
SELECT *, (row_number() OVER w - 1) // 20 + 1 AS page, ((row_number() OVER w - 1) % 20 + 1)::INT AS position
FROM grid WINDOW w AS (ORDER BY color DESC NULLS FIRST, product_id)
