WITH market_a AS MATERIALIZED (
    SELECT record_id, feed, body FROM landing_records WHERE feed = 'market_a' AND json_valid(body)
), reports AS (
    SELECT record_id, feed, body ->> 'ref' AS ref, body ->> 'state' AS state,
           to_timestamp(try_cast(body ->> 'created' AS BIGINT)) AS created_at, body ->> '$.total.currency' AS currency,
           try_cast(body ->> '$.total.cents' AS DECIMAL(20, 0)) * 0.01 AS amount
    FROM market_a
    WHERE json_type(body, ['$.ref', '$.state', '$.total.currency']) = ['VARCHAR', 'VARCHAR', 'VARCHAR']
      AND json_type(body, '$.created') LIKE '%BIGINT' AND json_type(body, '$.total.cents') LIKE '%BIGINT'
    UNION ALL
    SELECT record_id, feed, fields[1], fields[3], try_cast(fields[2] AS TIMESTAMPTZ) AS created_at, fields[4], amount
    FROM {{csv_lines}}
    WHERE feed = 'market_b' AND len(fields) = 5 AND list_count(fields) = 5 AND amount IS NOT NULL
      AND regexp_full_match(fields[2], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
      AND created_at IS NOT NULL
), combined AS (
    SELECT feed AS channel, state, created_at, currency, amount FROM reports
    QUALIFY row_number() OVER (PARTITION BY feed, ref ORDER BY record_id DESC) = 1
    UNION ALL
    SELECT coalesce(channel, 'unknown'), status, created_at, 'VND', total_amount FROM shop_orders
), converted AS (
    SELECT date_trunc('month', created_at)::DATE AS month, channel,
           CASE WHEN currency = 'VND' THEN amount ELSE round(amount * (
               SELECT rule_value FROM commerce_rules
               WHERE rule_type = 'exchange' AND code = currency AND is_active AND rule_value IS NOT NULL
                 AND effective_from <= created_at AND coalesce(created_at < effective_to, true)
               ORDER BY effective_from DESC, rule_id DESC LIMIT 1))::DECIMAL(28, 2) END AS value
    FROM combined WHERE lower(state) <> 'cancelled'
)
SELECT month, channel, count(*) AS orders, count(*) - count(value) AS unconverted,
       coalesce(sum(value), 0)::DECIMAL(28, 2) AS revenue,
       revenue / nullif(sum(revenue) OVER (PARTITION BY month), 0) AS share
FROM converted GROUP BY month, channel
