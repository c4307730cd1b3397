WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY event_time, event_id) AS n,
           list_position(['page_view', 'product_view', 'add_to_cart', 'checkout_started', 'payment_initiated',
                          'purchase'], event_type) AS kind
    FROM {{distinct_storefront}} WHERE session_id IS NOT NULL
), reached AS (
    SELECT session_id, 1 AS step, min(n) AS n FROM numbered WHERE kind = 1 GROUP BY session_id
    UNION ALL
    SELECT e.session_id, r.step + 1, min(e.n)
    FROM reached r JOIN numbered e ON e.session_id = r.session_id AND e.kind = r.step + 1 AND e.n > r.n GROUP BY 1, 2
), owners AS (
    SELECT session_id, arg_min(customer_id, n) AS owner FROM numbered WHERE customer_id IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT step, (first(event_time) OVER w)::DATE AS day, lead(step) OVER w IS NULL AND step < 6 AS leaves,
           (epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 1e6 AS seconds,
           [first(device_type) OVER w, first(traffic_source) OVER w, s.segment,
            (max(category_id) FILTER (step = 2) OVER (PARTITION BY session_id))::TEXT] AS labels
    FROM reached JOIN numbered USING (session_id, n) LEFT JOIN products USING (product_id)
    LEFT JOIN owners USING (session_id) LEFT JOIN shoppers s ON s.customer_id = owner
    WINDOW w AS (PARTITION BY session_id ORDER BY step)
), labelled AS (
    SELECT *, unnest(['device', 'source', 'segment', 'category']) AS dimension, unnest(labels) AS label FROM steps
)
SELECT day, dimension, coalesce(label, 'unknown') AS dimension_value, step, count(*) AS sessions,
       count(*) FILTER (leaves) AS dropped,
       sessions / lag(sessions) OVER (PARTITION BY day, dimension, dimension_value ORDER BY step) AS step_rate,
       avg(seconds) AS avg_seconds
FROM labelled GROUP BY day, dimension, dimension_value, step
