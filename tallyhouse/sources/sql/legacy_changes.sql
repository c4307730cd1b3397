-- The well-formed records of the old shop's change log.
WITH readable AS MATERIALIZED (
    SELECT record_id, body FROM landing_records WHERE feed = 'legacy' AND json_valid(body)
)
SELECT record_id, body, body ->> '$.payload.op' AS op, body ->> '$.payload.source.table' AS source_table,
       try_cast(body ->> '$.payload.source.ts_ms' AS BIGINT) AS ts_ms,
       CASE WHEN op = 'd' THEN body -> '$.payload.before' ELSE body -> '$.payload.after' END AS image,
       try_cast(image ->> 'entity_id' AS BIGINT) AS entity_id
FROM readable
WHERE op IN ('r', 'c', 'u', 'd') AND json_type(body, '$.payload.source.table') = 'VARCHAR'
  AND json_type(body, '$.payload.source.ts_ms') LIKE '%BIGINT' AND json_type(image, '$.entity_id') LIKE '%BIGINT'
