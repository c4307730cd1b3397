WITH transactions AS (
    SELECT date_trunc('month', min(event_time))::DATE AS month,
           coalesce(first(provider ORDER BY event_time, event_id), 'unknown') AS provider,
           coalesce(first(method ORDER BY event_time, event_id), 'unknown') AS method,
           min(epoch_us(event_time)) FILTER (status = 'authorized') AS authorized_at,
           min(epoch_us(event_time)) FILTER (status = 'captured') AS captured_at,
           min(epoch_us(event_time)) FILTER (status = 'refunded') AS refunded_at,
           bool_or(status = 'failed') AS has_failed, bool_or(status = 'chargeback') AS has_chargeback
    FROM service_events WHERE topic = 'payment' GROUP BY entity_key
)
SELECT month, provider, method, count(*) AS transactions, count(captured_at) AS captured,
       count(*) FILTER (has_failed) AS failed, count(refunded_at) AS refunded,
       count(*) FILTER (has_chargeback) AS chargebacks, count(captured_at) / count(*) AS success_rate,
       count(captured_at - authorized_at) / nullif(count(authorized_at), 0) AS capture_rate,
       avg(captured_at - authorized_at) / 1e6 AS avg_capture_seconds,
       avg(refunded_at - captured_at) / 3.6e9 AS avg_refund_hours
FROM transactions GROUP BY ALL
