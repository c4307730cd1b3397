WITH updates AS (
    SELECT *, body -> '$.payload.before' AS earlier FROM {{legacy_changes}}
    WHERE op = 'u' AND starts_with(source_table, 'customer') AND json_type(earlier) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY body ORDER BY record_id) = 1
), fields AS (
    SELECT *, unnest(list_distinct(json_keys(earlier) || json_keys(image))) AS field_name FROM updates
)
SELECT record_id, field_name, source_table, entity_id, make_timestamp(ts_ms * 1000) AS changed_at,
       earlier ->> field_name AS old_value, image ->> field_name AS new_value
FROM fields WHERE old_value IS DISTINCT FROM new_value
