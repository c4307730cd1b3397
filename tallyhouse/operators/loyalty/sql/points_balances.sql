SELECT customer_id, count(*) AS transactions,
       coalesce(sum(CASE e.status WHEN 'earn' THEN quantity WHEN 'redeem' THEN -quantity END)
                FILTER (coalesce(due_at > DATE '2025-07-01', true)), 0)::BIGINT AS balance
FROM {{distinct_service}} e JOIN shoppers USING (customer_id) WHERE topic = 'points' GROUP BY ALL
