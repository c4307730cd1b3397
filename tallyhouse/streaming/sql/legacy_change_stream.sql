SELECT source_table, entity_id, op, ts_ms, record_id, image ->> 'email' AS email, image ->> 'is_active' AS is_active,
       image ->> 'sku' AS sku, image ->> 'qty' AS qty
FROM {{legacy_changes}}
QUALIFY row_number() OVER (PARTITION BY source_table, entity_id ORDER BY ts_ms DESC, record_id DESC) = 1 AND op <> 'd'
