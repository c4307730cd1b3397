WITH entries(seller_code, day, owed, paid) AS (
    SELECT seller_code, completed_at::DATE, net::DECIMAL(28, 2), 0
    FROM {{commissioned_lines}} JOIN shop_orders USING (order_id) WHERE completed_at IS NOT NULL
    UNION ALL
    SELECT seller_code, event_time::DATE, -coalesce(amount, 0), 0 FROM {{distinct_service}} WHERE topic = 'penalty'
    UNION ALL
    SELECT fields[2], try_cast(fields[3] AS DATE) AS day, 0, amount FROM {{csv_lines}}
    WHERE feed = 'payout' AND len(fields) = 4 AND list_count(fields) = 4 AND amount IS NOT NULL
      AND regexp_full_match(fields[3], '\d{4}-\d\d-\d\d') AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY record_id) = 1
)
SELECT seller_code, date_trunc('week', day)::DATE AS week_start, sum(owed)::DECIMAL(28, 2) AS expected,
       sum(paid)::DECIMAL(28, 2) AS disbursed, (disbursed - expected)::DECIMAL(28, 2) AS difference,
       CASE sign(difference) WHEN 0 THEN 'matched' WHEN 1 THEN 'overpaid' ELSE 'underpaid' END AS status
FROM entries WHERE seller_code IS NOT NULL GROUP BY seller_code, week_start
