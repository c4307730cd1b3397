WITH payments AS (
    SELECT *, CASE WHEN json_valid(image ->> 'info') THEN image ->> 'info' END AS info
    FROM {{legacy_changes}} WHERE op = 'r' AND source_table = 'payment'
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY record_id DESC) = 1
)
SELECT entity_id, image ->> 'txn_id' AS txn_id, order_id,
       CASE WHEN regexp_full_match(info ->> 'amount_ordered', '-?\d{1,15}(\.\d{1,2})?')
            THEN try_cast(info ->> 'amount_ordered' AS DECIMAL(18, 2)) END AS amount,
       info ->> 'order_currency_code' AS currency,
       CASE WHEN (info ->> '$.card.last4') IS NOT NULL THEN '****' END AS card_last4,
       CASE WHEN order_id IS NULL THEN 'orphan' WHEN amount IS NULL THEN 'unreadable'
            WHEN abs(amount - total_amount) > 0.01 THEN 'mismatch' ELSE 'ok' END AS verdict
FROM payments LEFT JOIN shop_orders ON order_number = (image ->> 'order_number')
