SELECT seq, order_key,
       CASE WHEN NOT is_obj THEN ['unparsable'] ELSE list_sort(list_filter([
           CASE WHEN order_id IS NULL THEN 'order_id' END, CASE WHEN delivery_id IS NULL THEN 'delivery_id' END,
           CASE WHEN courier_id IS NULL THEN 'courier_id' END, CASE WHEN address IS NULL THEN 'address' END,
           CASE WHEN order_ts IS NULL THEN 'order_ts' END, CASE WHEN delivery_ts IS NULL THEN 'delivery_ts' END,
           CASE WHEN rate IS NULL THEN 'rate' END, CASE WHEN sum IS NULL THEN 'sum' END,
           CASE WHEN tip_sum IS NULL THEN 'tip_sum' END], lambda x: x IS NOT NULL)) END AS errors
FROM (
  SELECT seq, coalesce(json_type(pj), '') = 'OBJECT' AS is_obj,
         CASE WHEN json_type(pj) = 'OBJECT' AND json_type(pj, '$.order_id') = 'VARCHAR' THEN pj ->> '$.order_id' END AS order_key,
         CASE WHEN json_type(pj, '$.order_id') = 'VARCHAR' THEN pj ->> '$.order_id' END AS order_id,
         CASE WHEN json_type(pj, '$.delivery_id') = 'VARCHAR' THEN pj ->> '$.delivery_id' END AS delivery_id,
         CASE WHEN json_type(pj, '$.courier_id') = 'VARCHAR' THEN pj ->> '$.courier_id' END AS courier_id,
         CASE WHEN json_type(pj, '$.address') = 'VARCHAR' THEN pj ->> '$.address' END AS address,
         CASE WHEN json_type(pj, '$.order_ts') = 'VARCHAR'
               AND regexp_full_match(pj ->> '$.order_ts', '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN try_cast(pj ->> '$.order_ts' AS TIMESTAMP) END AS order_ts,
         CASE WHEN json_type(pj, '$.delivery_ts') = 'VARCHAR'
               AND regexp_full_match(pj ->> '$.delivery_ts', '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN try_cast(pj ->> '$.delivery_ts' AS TIMESTAMP) END AS delivery_ts,
         CASE WHEN json_type(pj, '$.rate') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
               AND try_cast(pj ->> '$.rate' AS DECIMAL(38, 9)) = floor(try_cast(pj ->> '$.rate' AS DECIMAL(38, 9)))
              THEN 1 END AS rate,
         CASE WHEN json_type(pj, '$.sum') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR') THEN try_cast(pj ->> '$.sum' AS DECIMAL(19, 2)) END AS sum,
         CASE WHEN json_type(pj, '$.tip_sum') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR') THEN try_cast(pj ->> '$.tip_sum' AS DECIMAL(19, 2)) END AS tip_sum
  FROM df_valid)
WHERE NOT is_obj OR order_id IS NULL OR delivery_id IS NULL OR courier_id IS NULL OR address IS NULL
   OR order_ts IS NULL OR delivery_ts IS NULL OR rate IS NULL OR sum IS NULL OR tip_sum IS NULL
