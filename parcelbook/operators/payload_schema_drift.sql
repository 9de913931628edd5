SELECT feed, field, CAST(count(*) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE json_type(pj, '$."' || field || '"') = 'NULL') AS BIGINT) AS nulls,
       CASE feed WHEN 'couriers' THEN field IN ('_id', 'name')
            ELSE field IN ('order_id', 'order_ts', 'delivery_id', 'courier_id', 'address', 'delivery_ts', 'rate', 'sum', 'tip_sum') END AS known
FROM (SELECT 'couriers' AS feed, seq, pj, unnest(json_keys(pj)) AS field FROM cf_valid WHERE json_type(pj) = 'OBJECT'
      UNION ALL
      SELECT 'deliveries', seq, pj, unnest(json_keys(pj)) FROM df_valid WHERE json_type(pj) = 'OBJECT')
GROUP BY feed, field
