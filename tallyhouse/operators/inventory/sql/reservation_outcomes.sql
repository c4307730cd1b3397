WITH decided AS (
    SELECT event_time::DATE AS day, coalesce(method, 'unknown') AS method, quantity,
           CASE WHEN closed_at < deadline THEN closed_as WHEN deadline <= DATE '2025-07-01' THEN 'expired'
                ELSE 'live' END AS outcome
    FROM {{reservations}}
)
SELECT day, method, count(*) AS reservations, count(*) FILTER (outcome = 'fulfilled') AS fulfilled,
       count(*) FILTER (outcome = 'cancelled') AS cancelled, count(*) FILTER (outcome = 'expired') AS expired,
       count(*) FILTER (outcome = 'live') AS live,
       coalesce(sum(quantity) FILTER (outcome = 'expired'), 0)::BIGINT AS expired_units,
       fulfilled / reservations AS conversion_rate, expired / reservations AS expiry_rate
FROM decided GROUP BY day, method
