WITH shown AS (
    SELECT DISTINCT event_id, action, event_time, session_id, customer_id, event_time::DATE AS day,
           coalesce(banner_code, 'unknown') AS banner_code, coalesce(placement, 'unknown') AS placement,
           coalesce(variant, 'unknown') AS variant
    FROM banner_events WHERE action IN ('view', 'click')
), credits AS (
    SELECT c.event_id, p.amount
    FROM (SELECT * FROM {{distinct_storefront}} WHERE event_type = 'purchase') p
    JOIN (SELECT * FROM shown WHERE action = 'click') c
      ON (c.session_id = p.session_id OR c.customer_id = p.customer_id)
     AND c.event_time BETWEEN p.event_time - INTERVAL 24 HOURS AND p.event_time
    QUALIFY row_number() OVER (PARTITION BY p.event_id ORDER BY c.event_time DESC, c.event_id DESC) = 1
)
SELECT day, banner_code, placement, variant, count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'click') AS clicks, clicks / nullif(views, 0) AS click_rate,
       coalesce(sum(bought), 0)::BIGINT AS purchases, coalesce(sum(paid), 0)::DECIMAL(28, 2) AS revenue,
       count(bought) / nullif(clicks, 0) AS conversion_rate
FROM shown
LEFT JOIN (SELECT event_id, count(*) AS bought, sum(amount) AS paid FROM credits GROUP BY ALL) USING (event_id)
GROUP BY day, banner_code, placement, variant
