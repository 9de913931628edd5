-- Batches of 1000 candidates in id order; everything before the first batch holding an unresolved row.
WITH c AS (
  SELECT r.*, (row_number() OVER (ORDER BY id) - 1) // 1000 AS batch,
         order_ref IS NOT NULL AND courier_ref IS NOT NULL AND address_ref IS NOT NULL AS ok
  FROM resolved r)
SELECT id, order_ref AS order_id, courier_ref AS courier_id, address_ref AS address_id, order_ts, delivery_ts, rate, sum, tip_sum
FROM c WHERE batch < coalesce((SELECT min(batch) FROM c WHERE NOT ok), 1 << 62)
