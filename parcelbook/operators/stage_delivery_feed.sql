SELECT id, object_key, object_value FROM stg_deliveries
