WITH months AS (
    SELECT date_trunc('month', min(created_at)::TIMESTAMP) AS first_month,
           unnest(generate_series(first_month, TIMESTAMP '2025-06-01', INTERVAL 1 MONTH)) AS m
    FROM shoppers
), bought AS (
    SELECT customer_id, date_trunc('month', o.created_at::TIMESTAMP) AS bought_in, sum(total_amount) AS spent
    FROM {{placed_orders}} o JOIN shoppers USING (customer_id) GROUP BY ALL
), counted AS (
    SELECT *, (SELECT count(*) FROM shoppers WHERE date_trunc('month', created_at::TIMESTAMP) = m) AS joined,
           (SELECT count(*) FROM shoppers WHERE date_trunc('month', created_at::TIMESTAMP) <= m) AS everybody,
           (SELECT count(*) FROM bought WHERE bought_in = m) AS active,
           (SELECT count(b.customer_id) / nullif(count(*), 0) FROM bought a LEFT JOIN bought b
              ON b.customer_id = a.customer_id AND b.bought_in = a.bought_in + INTERVAL 1 MONTH
            WHERE a.bought_in + INTERVAL 1 MONTH = m) AS kept,
           (SELECT coalesce(sum(spent), 0) FROM bought WHERE bought_in <= m) AS spent,
           (SELECT coalesce(sum(amount), 0) FROM {{distinct_service}}
            WHERE topic = 'marketing' AND date_trunc('month', event_time::TIMESTAMP) = m) AS marketing
    FROM months
)
SELECT m::DATE AS month, joined AS new_customers, everybody AS total_customers, active AS active_customers,
       joined / nullif(everybody - joined, 0) AS growth, CASE WHEN m > first_month THEN kept END AS retention,
       1 - retention AS churn, spent / everybody AS avg_lifetime_value,
       marketing / nullif(joined, 0) AS acquisition_cost
FROM counted
