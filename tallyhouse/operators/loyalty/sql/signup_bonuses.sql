WITH first_referrals AS (
    SELECT * FROM referrals
    WHERE referrer_id <> referee_id AND referrer_id IN (SELECT customer_id FROM shoppers)
      AND referee_id IN (SELECT customer_id FROM shoppers)
    QUALIFY row_number() OVER (PARTITION BY referee_id ORDER BY created_at, referral_id) = 1
), bonuses AS (
    SELECT 'welcome' AS bonus, customer_id AS new_customer_id, customer_id, NULL::BIGINT AS referral_id,
           500::BIGINT AS points, created_at AS earned_at
    FROM shoppers WHERE deleted_at IS NULL
    UNION ALL
    SELECT 'referral', referee_id, referrer_id, referral_id, 1000, bought_at
    FROM first_referrals
    JOIN (SELECT customer_id, min(completed_at) AS bought_at FROM shop_orders GROUP BY ALL) ON customer_id = referee_id
    WHERE bought_at >= created_at AND coalesce(bought_at < expires_at, true)
      AND referrer_id IN (SELECT customer_id FROM shoppers WHERE deleted_at IS NULL)
)
SELECT *, earned_at + INTERVAL 24 MONTHS AS due_at FROM bonuses
