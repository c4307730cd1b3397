WITH pairs AS (
    SELECT unnest((SELECT list(DISTINCT experiment) FROM storefront_events WHERE experiment IS NOT NULL)) AS experiment,
           customer_id
    FROM shoppers WHERE deleted_at IS NULL
)
SELECT *, (('0x' || sha256(experiment || ':' || customer_id)[:8])::BIGINT % 100)::INT AS bucket,
       CASE WHEN bucket < 50 THEN 'A' ELSE 'B' END AS variant
FROM pairs
