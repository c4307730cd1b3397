SELECT customer_id, count(*) AS orders, sum(total_amount)::DECIMAL(28, 2) AS lifetime_value,
       lifetime_value / greatest((epoch(DATE '2025-07-01') - epoch(s.created_at)) / 86400 / 365, 1) AS yearly_value,
       ['very_low', 'low', 'medium', 'high', 'top'][
           1 + 5 * (rank() OVER (ORDER BY lifetime_value) - 1) // count(*) OVER ()] AS segment
FROM {{placed_orders}} o JOIN shoppers s USING (customer_id)
WHERE o.created_at < DATE '2025-07-01' AND deleted_at IS NULL GROUP BY customer_id, s.created_at
