WITH attempts AS (
    SELECT event_id, customer_id, event_type, event_time, radians(latitude) AS lat, radians(longitude) AS lon,
           row_number() OVER (PARTITION BY customer_id ORDER BY event_time, event_id) AS n
    FROM {{distinct_storefront}}
    WHERE event_type IN ('login', 'login_failed') AND customer_id IS NOT NULL AND lat + lon IS NOT NULL
)
SELECT a.event_id, a.customer_id, b.event_id AS previous_event_id,
       2 * 6371 * asin(sqrt(sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))
           AS distance_km,
       (epoch_us(a.event_time) - epoch_us(b.event_time)) / 3.6e9 AS hours
FROM attempts a ASOF JOIN (SELECT * FROM attempts WHERE event_type = 'login') b
  ON a.customer_id = b.customer_id AND a.n > b.n
WHERE distance_km > greatest(1, 900 * hours)
