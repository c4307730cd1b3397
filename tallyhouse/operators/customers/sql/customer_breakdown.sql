WITH spend AS (
    SELECT customer_id, sum(total_amount) AS spent FROM {{placed_orders}}
    WHERE created_at < DATE '2025-07-01' GROUP BY ALL
), labelled AS (
    SELECT spent, unnest(['segment', 'status', 'customer_group', 'country']) AS dimension,
           unnest([segment, status, customer_group, country]) AS label
    FROM shoppers LEFT JOIN spend USING (customer_id) WHERE deleted_at IS NULL
)
SELECT dimension, coalesce(label, 'unknown') AS dimension_value, count(*) AS customers, count(spent) AS buyers,
       avg(coalesce(spent, 0)) AS avg_lifetime_value,
       100 * customers / sum(customers) OVER (PARTITION BY dimension) AS percentage
FROM labelled GROUP BY dimension, dimension_value
