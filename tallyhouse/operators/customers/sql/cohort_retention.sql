WITH members AS (
    SELECT customer_id, date_trunc('month', created_at)::DATE AS cohort_month,
           unnest(generate_series(0, date_diff('month', cohort_month, DATE '2025-06-01')))::INT AS months_since
    FROM shoppers
)
SELECT cohort_month, months_since, count(DISTINCT m.customer_id) AS cohort_size,
       count(DISTINCT o.customer_id) AS buyers,
       buyers / cohort_size AS retention, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
FROM members m LEFT JOIN {{placed_orders}} o
  ON o.customer_id = m.customer_id AND date_trunc('month', o.created_at)::DATE = cohort_month + to_months(months_since)
GROUP BY cohort_month, months_since
