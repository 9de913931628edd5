SELECT 'couriers' AS table_name, id, ['name'] AS errors FROM stg_couriers WHERE coalesce(json_type(object_value, '$.name'), '') <> 'VARCHAR'
UNION ALL
SELECT 'orders', id, list_sort(list_filter([CASE WHEN order_ts IS NULL THEN 'order_ts' END, CASE WHEN sum IS NULL THEN 'sum' END],
                                           lambda x: x IS NOT NULL))
FROM parsed_ok WHERE NOT order_ok
UNION ALL
SELECT 'deliveries', id, list_sort(list_filter([CASE WHEN delivery_id IS NULL THEN 'delivery_id' END,
                                               CASE WHEN delivery_ts IS NULL THEN 'delivery_ts' END,
                                               CASE WHEN rate IS NULL THEN 'rate' END,
                                               CASE WHEN tip_sum IS NULL THEN 'tip_sum' END], lambda x: x IS NOT NULL))
FROM parsed_ok WHERE NOT delivery_ok
