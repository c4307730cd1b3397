WITH touches AS (
    SELECT * FROM {{distinct_storefront}} WHERE customer_id IS NOT NULL AND session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, session_id ORDER BY event_time, event_id) = 1
), pairs AS (
    SELECT coalesce(CASE WHEN t.event_id IS NULL THEN p.traffic_source ELSE t.traffic_source END, 'unknown') AS source,
           coalesce(p.amount, 0) AS amount, count(*) OVER (PARTITION BY p.event_id) AS n,
           row_number() OVER (PARTITION BY p.event_id ORDER BY t.event_time, t.event_id) AS i
    FROM {{distinct_storefront}} p LEFT JOIN touches t
      ON t.customer_id = p.customer_id AND t.event_time BETWEEN p.event_time - INTERVAL 30 DAY AND p.event_time
    WHERE p.event_type = 'purchase'
), shares AS (
    SELECT *, unnest(['first', 'last', 'linear']) AS model, unnest([(i = 1)::INT, (i = n)::INT, 1 / n]) AS share
    FROM pairs
)
SELECT model, source, sum(share) AS purchases, sum(share * amount) AS revenue FROM shares WHERE share > 0 GROUP BY ALL
