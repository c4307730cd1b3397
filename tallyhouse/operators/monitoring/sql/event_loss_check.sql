WITH counts AS (
    SELECT 'storefront' AS source, event_type AS event_kind, event_time::DATE AS day, count(DISTINCT event_id) AS n
    FROM storefront_events GROUP BY ALL
    UNION ALL
    SELECT 'service', topic, event_time::DATE, count(DISTINCT event_id) FROM service_events GROUP BY ALL
), spans AS (
    SELECT source, event_kind, min(day) AS first_day, max(max(day)) OVER (PARTITION BY source) AS last_day
    FROM counts GROUP BY source, event_kind
), days AS (
    SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM spans
)
SELECT source, event_kind, day, coalesce(n, 0) AS events, sum(events) OVER w / 7 AS week_mean,
       70 * events < 8 * sum(events) OVER w AS alert
FROM days LEFT JOIN counts USING (source, event_kind, day)
WINDOW w AS (PARTITION BY source, event_kind ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY day >= first_day + 7
