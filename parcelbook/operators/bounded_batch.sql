SELECT id, object_key, object_value FROM stg_deliveries ORDER BY id LIMIT 1000
