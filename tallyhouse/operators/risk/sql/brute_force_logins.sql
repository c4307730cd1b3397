WITH failed AS (
    SELECT * FROM {{distinct_storefront}} WHERE event_type = 'login_failed' AND ip_address <> ''
)
SELECT a.event_id, a.ip_address, a.event_time, count(*) AS failures, count(DISTINCT b.customer_id) AS accounts
FROM failed a JOIN failed b
  ON b.ip_address = a.ip_address AND b.event_time > a.event_time - INTERVAL 15 MINUTE AND b.event_time <= a.event_time
GROUP BY ALL HAVING failures > 5
