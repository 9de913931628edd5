-- The star schema over both feeds, written for DuckDB as an independent
-- statement of the same rules: staging (lowest seq per key among JSON
-- objects with a string key), typed fields, the four dimensions, and facts
-- resolved by exact business keys. Other reference queries select from
-- these common table expressions.
cf AS (SELECT DISTINCT seq, fetched_at, payload FROM courier_feed),
df AS (SELECT DISTINCT seq, fetched_at, payload FROM delivery_feed),
cf_valid AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS pj FROM cf),
cf_class AS (
  SELECT seq, fetched_at, payload,
         CASE WHEN json_type(pj) = 'OBJECT' AND json_type(pj, '$._id') = 'VARCHAR' THEN pj ->> '$._id' END AS object_key,
         CASE WHEN coalesce(json_type(pj), '') <> 'OBJECT' THEN 'unparsable'
              WHEN coalesce(json_type(pj, '$._id'), '') <> 'VARCHAR' THEN 'missing_key' END AS reason
  FROM cf_valid),
df_valid AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS pj FROM df),
df_class AS (
  SELECT seq, fetched_at, payload,
         CASE WHEN json_type(pj) = 'OBJECT' AND json_type(pj, '$.order_id') = 'VARCHAR' THEN pj ->> '$.order_id' END AS object_key,
         CASE WHEN coalesce(json_type(pj), '') <> 'OBJECT' THEN 'unparsable'
              WHEN coalesce(json_type(pj, '$.order_id'), '') <> 'VARCHAR' THEN 'missing_key' END AS reason
  FROM df_valid),
stg_couriers AS (
  SELECT seq AS id, object_key, payload AS object_value, fetched_at
  FROM (SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY seq) AS rn FROM cf_class WHERE reason IS NULL)
  WHERE rn = 1),
stg_deliveries AS (
  SELECT seq AS id, object_key, payload AS object_value, fetched_at
  FROM (SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY seq) AS rn FROM df_class WHERE reason IS NULL)
  WHERE rn = 1),
typed AS (
  SELECT id, object_key AS order_id, fetched_at, object_value AS p,
         json_type(object_value, '$.order_ts') AS t_ots, object_value ->> '$.order_ts' AS s_ots,
         json_type(object_value, '$.delivery_ts') AS t_dts, object_value ->> '$.delivery_ts' AS s_dts,
         json_type(object_value, '$.rate') AS t_rate, object_value ->> '$.rate' AS s_rate,
         json_type(object_value, '$.sum') AS t_sum, object_value ->> '$.sum' AS s_sum,
         json_type(object_value, '$.tip_sum') AS t_tip, object_value ->> '$.tip_sum' AS s_tip
  FROM stg_deliveries),
parsed AS (
  SELECT id, order_id, fetched_at,
         CASE WHEN t_ots = 'VARCHAR' AND regexp_full_match(s_ots, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN try_cast(s_ots AS TIMESTAMP) END AS order_ts,
         CASE WHEN json_type(p, '$.delivery_id') = 'VARCHAR' THEN p ->> '$.delivery_id' END AS delivery_id,
         CASE WHEN json_type(p, '$.courier_id') = 'VARCHAR' THEN p ->> '$.courier_id' END AS courier_id,
         CASE WHEN json_type(p, '$.address') = 'VARCHAR' THEN p ->> '$.address' END AS address,
         CASE WHEN t_dts = 'VARCHAR' AND regexp_full_match(s_dts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN try_cast(s_dts AS TIMESTAMP) END AS delivery_ts,
         CASE WHEN t_rate IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
               AND try_cast(s_rate AS DECIMAL(38, 9)) = floor(try_cast(s_rate AS DECIMAL(38, 9)))
              THEN try_cast(try_cast(s_rate AS DECIMAL(38, 9)) AS INTEGER) END AS rate,
         CASE WHEN t_sum IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR') THEN try_cast(s_sum AS DECIMAL(19, 2)) END AS sum,
         CASE WHEN t_tip IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR') THEN try_cast(s_tip AS DECIMAL(19, 2)) END AS tip_sum
  FROM typed),
parsed_ok AS (
  SELECT *, (order_ts IS NOT NULL AND sum IS NOT NULL) AS order_ok,
         (delivery_id IS NOT NULL AND delivery_ts IS NOT NULL AND rate IS NOT NULL AND tip_sum IS NOT NULL) AS delivery_ok
  FROM parsed),
dim_couriers AS (
  SELECT id, object_key AS courier_id, object_value ->> '$.name' AS name
  FROM stg_couriers WHERE json_type(object_value, '$.name') = 'VARCHAR'),
dim_addresses AS (SELECT min(id) AS id, address FROM parsed_ok WHERE address IS NOT NULL GROUP BY address),
dim_orders AS (SELECT id, order_id, order_ts, sum FROM parsed_ok WHERE order_ok),
delivery_winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY id) AS rn FROM parsed_ok WHERE delivery_ok)
  WHERE rn = 1),
dim_deliveries AS (SELECT id, delivery_id, delivery_ts, rate, tip_sum FROM delivery_winners),
resolved AS (
  SELECT w.id, w.delivery_id, w.courier_id AS courier_key, w.delivery_ts, w.rate, w.tip_sum,
         o.id AS order_ref, o.order_ts, o.sum, c.id AS courier_ref, a.id AS address_ref
  FROM delivery_winners w
  LEFT JOIN dim_orders o ON o.order_id = w.order_id
  LEFT JOIN dim_couriers c ON c.courier_id = w.courier_id
  LEFT JOIN dim_addresses a ON a.address = w.address),
fct_deliveries AS (
  SELECT id, order_ref AS order_id, courier_ref AS courier_id, address_ref AS address_id,
         order_ts, delivery_ts, rate, sum, tip_sum
  FROM resolved
  WHERE order_ref IS NOT NULL AND courier_ref IS NOT NULL AND address_ref IS NOT NULL),
month_stats AS (
  SELECT courier_id, CAST(year(order_ts) AS INTEGER) AS settlement_year,
         CAST(month(order_ts) AS INTEGER) AS settlement_month,
         CAST(count(*) AS BIGINT) AS orders_count, CAST(sum(sum) AS DECIMAL(20, 2)) AS total,
         CAST(sum(rate) AS BIGINT) AS rate_sum, CAST(sum(tip_sum) AS DECIMAL(20, 2)) AS tips
  FROM fct_deliveries GROUP BY ALL),
tiered AS (
  SELECT *, CASE WHEN rate_sum * 10 >= 49 * orders_count THEN 4
                 WHEN rate_sum * 10 >= 45 * orders_count THEN 3
                 WHEN rate_sum >= 4 * orders_count THEN 2 ELSE 1 END AS tier
  FROM month_stats),
paid AS (
  SELECT *, greatest(CASE tier WHEN 1 THEN 0.05 WHEN 2 THEN 0.07 WHEN 3 THEN 0.08 ELSE 0.10 END * total,
                     CASE tier WHEN 1 THEN 100 WHEN 2 THEN 150 WHEN 3 THEN 175 ELSE 200 END * CAST(orders_count AS DECIMAL(20, 0))) AS payout
  FROM tiered),
full_ledger AS (
  SELECT p.courier_id, c.name AS courier_name, p.settlement_year, p.settlement_month, p.orders_count,
         CAST(total AS DECIMAL(19, 2)) AS orders_total_sum,
         CAST(CAST((200 * rate_sum + orders_count) // (2 * orders_count) AS DECIMAL(38, 0)) / 100 AS DECIMAL(19, 2)) AS rate_avg,
         CAST(round(total * 0.25, 2) AS DECIMAL(19, 2)) AS order_processing_fee,
         CAST(round(payout, 2) AS DECIMAL(19, 2)) AS courier_order_sum,
         CAST(tips AS DECIMAL(19, 2)) AS courier_tips_sum,
         CAST(round(payout + tips * 0.95, 2) AS DECIMAL(19, 2)) AS courier_reward_sum
  FROM paid p LEFT JOIN dim_couriers c ON c.id = p.courier_id)
