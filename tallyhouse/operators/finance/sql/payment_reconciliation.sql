WITH settlements AS (
    SELECT DISTINCT body, fields[1] AS txn_id, try_cast(fields[3] AS DATE) AS day, amount FROM {{csv_lines}}
    WHERE feed = 'settlement' AND len(fields) = 4 AND list_count(fields) = 4 AND amount IS NOT NULL
      AND regexp_full_match(fields[3], '\d{4}-\d\d-\d\d') AND day IS NOT NULL
), gateway AS (
    SELECT txn_id, sum(amount)::DECIMAL(28, 2) AS settled_amount, min(day) AS settled_on FROM settlements GROUP BY ALL
), ledger AS (
    SELECT entity_key AS txn_id, order_id, coalesce(amount, 0) AS captured_amount, event_time
    FROM {{first_service_events}} WHERE topic = 'payment' AND status = 'captured'
)
SELECT txn_id, order_id, captured_amount, settled_amount,
       CASE WHEN captured_amount = settled_amount THEN 'matched' WHEN captured_amount IS NULL THEN 'gateway_only'
            WHEN settled_amount IS NULL THEN 'pending_settlement' ELSE 'amount_mismatch' END AS status,
       (coalesce(settled_amount, 0) - coalesce(captured_amount, 0))::DECIMAL(28, 2) AS discrepancy,
       coalesce(event_time::DATE, settled_on) AS report_date,
       sum(abs(discrepancy)) OVER (PARTITION BY report_date) > 10000000 AS day_alert
FROM ledger FULL JOIN gateway USING (txn_id)
