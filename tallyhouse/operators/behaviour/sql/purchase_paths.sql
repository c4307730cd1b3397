WITH numbered AS (
    SELECT *, count(*) FILTER (event_type = 'purchase') OVER (
               PARTITION BY customer_id ORDER BY event_time DESC, event_id DESC) AS journey
    FROM {{distinct_storefront}} WHERE customer_id IS NOT NULL AND event_type <> 'exposure'
), journeys AS (
    SELECT customer_id, sum(amount) FILTER (event_type = 'purchase') AS amount,
           list(event_type ORDER BY event_time, event_id)[:-2] AS types
    FROM numbered WHERE journey > 0 GROUP BY customer_id, journey
)
SELECT coalesce(array_to_string([t FOR t, i IN types IF i = 1 OR t <> types[i - 1]][-5:], '>'), '') AS path,
       count(*) AS purchases, count(DISTINCT customer_id) AS customers,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue, avg(len(types)) AS avg_touchpoints
FROM journeys GROUP BY path
