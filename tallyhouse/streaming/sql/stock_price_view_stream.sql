SELECT topic, entity_key, product_id, sequence_number, event_time AS updated_at,
       if(topic = 'stock', free_stock, NULL) AS free_stock, if(topic = 'stock', free_stock > 0, NULL) AS in_stock,
       if(topic = 'price', amount, NULL) AS price
FROM service_events
WHERE sequence_number IS NOT NULL AND product_id IS NOT NULL AND (in_stock IS NOT NULL OR price IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY topic, entity_key ORDER BY sequence_number DESC, event_id DESC) = 1
