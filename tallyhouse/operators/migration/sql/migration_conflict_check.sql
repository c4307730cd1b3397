WITH latest AS (
    SELECT * FROM {{legacy_changes}} WHERE source_table = 'customer'
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY ts_ms DESC, record_id DESC) = 1
), legacy AS (
    SELECT entity_id::TEXT AS legacy_key, image ->> 'email' AS old_email,
           coalesce((image ->> 'is_active') = '1', false) AS old_active,
           try_strptime(image ->> 'updated_at', '%Y-%m-%d %H:%M:%S') AS old_time
    FROM latest WHERE op <> 'd'
), platform AS (
    SELECT *, coalesce(status = 'active', false) AS active FROM shoppers WHERE legacy_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY legacy_key ORDER BY customer_id) = 1
)
SELECT legacy_key, customer_id,
       CASE WHEN customer_id IS NULL THEN 'legacy_only' WHEN old_active IS NULL THEN 'platform_only'
            WHEN old_email = email AND old_active = active THEN 'equal' WHEN old_time > updated_at THEN 'legacy_newer'
            WHEN old_time = updated_at THEN 'tie' ELSE 'platform_newer' END AS finding,
       if(finding LIKE 'legacy%', old_email, email) AS email,
       if(finding LIKE 'legacy%', old_active, active) AS is_active
FROM legacy FULL JOIN platform USING (legacy_key)
