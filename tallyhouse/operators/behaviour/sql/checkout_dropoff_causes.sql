WITH dropoffs AS (
    SELECT session_id, min(event_time) FILTER (event_type = 'checkout_started') AS started, started::DATE AS day,
           count(*) OVER (PARTITION BY day) AS day_total
    FROM storefront_events WHERE session_id IS NOT NULL GROUP BY session_id
    HAVING started IS NOT NULL AND NOT bool_or(event_type = 'purchase')
)
SELECT day, CASE WHEN event_type = 'error' THEN coalesce(error_code, 'unknown') ELSE coalesce(event_type, 'none') END
            AS cause,
       count(DISTINCT d.session_id) AS sessions, sessions / day_total AS share
FROM dropoffs d LEFT JOIN storefront_events e
  ON e.session_id = d.session_id AND event_type IN ('error', 'payment_failed')
 AND event_time BETWEEN started AND started + INTERVAL 30 MINUTE
GROUP BY day, cause, day_total
