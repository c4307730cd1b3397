WITH snapshot AS (
    SELECT * FROM {{legacy_changes}} WHERE op = 'r'
    QUALIFY row_number() OVER (PARTITION BY source_table, entity_id ORDER BY record_id DESC) = 1
), entries AS (
    SELECT try_cast(image ->> 'owner_id' AS BIGINT) AS entity_id, image ->> 'attribute' AS name, image ->> 'value' AS v
    FROM snapshot WHERE source_table = 'customer_attribute'
), attributes AS (
    SELECT entity_id, max(v) FILTER (name = 'firstname') AS firstname, max(v) FILTER (name = 'lastname') AS lastname,
           max(v) FILTER (name = 'dob') AS dob, max(v) FILTER (name = 'gender') AS gender
    FROM entries GROUP BY ALL
), customers AS (
    SELECT *, sha256('customer:' || entity_id) AS h,
           (SELECT min(customer_id) FROM shoppers WHERE legacy_key = entity_id::TEXT) AS customer_id
    FROM snapshot
    WHERE source_table = 'customer' AND regexp_full_match(image ->> 'created_at', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
      AND try_strptime(image ->> 'created_at', '%Y-%m-%d %H:%M:%S') >= DATE '2020-01-01'
)
SELECT entity_id, concat_ws('-', h[1:8], h[9:12], '8' || h[14:16], 'a' || h[18:20], h[21:32]) AS new_id, customer_id,
       if(customer_id IS NULL, 'insert', 'update') AS action, image ->> 'email' AS email,
       coalesce(firstname, '') AS first_name, coalesce(lastname, '') AS last_name,
       CASE WHEN regexp_full_match(dob, '\d{4}-\d\d-\d\d') THEN try_cast(dob AS DATE) END AS date_of_birth, gender,
       coalesce((image ->> 'is_active') = '1', false) AS is_active
FROM customers LEFT JOIN attributes USING (entity_id)
