WITH messages AS (
    SELECT coalesce(method, 'unknown') AS c, coalesce(provider, 'unknown') AS p,
           (SELECT list(status) FROM service_events e WHERE e.topic = m.topic AND e.entity_key = m.entity_key) AS seen,
           EXISTS (SELECT 1 FROM {{placed_orders}} o WHERE o.customer_id = m.customer_id AND created_at > event_time
                   AND created_at <= event_time + INTERVAL 48 HOUR) AS converted
    FROM {{first_service_events}} m WHERE topic = 'message' AND status = 'sent'
)
SELECT (grouping(c) + grouping(p))::INT AS level, coalesce(c, 'all') AS channel, coalesce(p, 'all') AS provider,
       count(*) AS sent, count(*) FILTER ('delivered' IN seen) AS delivered,
       count(*) FILTER ('failed' IN seen) AS failed,
       count(*) FILTER ('bounced' IN seen) AS bounced, count(*) FILTER ('complained' IN seen) AS complained,
       count(*) FILTER ('unsubscribed' IN seen) AS unsubscribed, delivered / sent AS delivery_rate,
       avg(('opened' IN seen)::INT) FILTER ('delivered' IN seen) AS open_rate,
       avg(('clicked' IN seen)::INT) FILTER ('delivered' IN seen) AS click_rate, avg(converted::INT) AS conversion_rate
FROM messages GROUP BY ROLLUP (c, p) HAVING count(*) > 0
