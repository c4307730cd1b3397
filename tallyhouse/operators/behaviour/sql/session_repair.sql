WITH marked AS (
    SELECT *, row_number() OVER w AS n, event_time > lag(event_time) OVER w + INTERVAL 30 MINUTE AS paused
    FROM {{distinct_storefront}} WHERE customer_id IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY event_time, event_id)
), visits AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY customer_id ORDER BY n) AS visit FROM marked
), carried AS (
    SELECT *, last(session_id IGNORE NULLS) OVER w AS known, first(event_id) OVER w AS opener
    FROM visits WINDOW w AS (PARTITION BY customer_id, visit ORDER BY n)
)
SELECT event_id, customer_id, coalesce(known, 'derived-' || opener) AS session_id, known IS NULL AS derived
FROM carried WHERE carried.session_id IS NULL
