WITH members AS (
    SELECT customer_id,
           sum(total_amount) FILTER (completed_at >= DATE '2024-07-01' AND completed_at < DATE '2025-07-01') AS spent
    FROM shoppers LEFT JOIN shop_orders USING (customer_id) WHERE deleted_at IS NULL GROUP BY ALL
)
SELECT CASE WHEN spent >= 50000000 THEN 'Platinum' WHEN spent >= 15000000 THEN 'Gold'
            WHEN spent >= 5000000 THEN 'Silver' ELSE 'Bronze' END AS tier,
       count(DISTINCT customer_id) AS members, count(DISTINCT customer_id) / (SELECT count(*) FROM members) AS share,
       coalesce(sum(quantity) FILTER (status = 'earn'), 0)::BIGINT AS earned,
       coalesce(sum(quantity) FILTER (status = 'redeem'), 0)::BIGINT AS redeemed,
       coalesce(sum(quantity) FILTER (status = 'earn' AND reason = 'purchase'), 0)::BIGINT AS from_purchase,
       coalesce(sum(quantity) FILTER (status = 'earn' AND reason = 'campaign'), 0)::BIGINT AS from_campaign,
       coalesce(sum(quantity) FILTER (status = 'earn' AND reason = 'referral'), 0)::BIGINT AS from_referral,
       redeemed / nullif(earned, 0) AS redemption_rate
FROM members LEFT JOIN (SELECT * FROM {{distinct_service}} WHERE topic = 'points') USING (customer_id) GROUP BY tier
