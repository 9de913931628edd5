SELECT 'couriers' AS feed, id, object_key, object_value FROM stg_couriers
UNION ALL
SELECT 'deliveries', id, object_key, object_value FROM stg_deliveries
