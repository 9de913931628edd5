WITH c AS (
  SELECT r.*, (row_number() OVER (ORDER BY id) - 1) // 1000 AS batch,
         order_ref IS NOT NULL AND courier_ref IS NOT NULL AND address_ref IS NOT NULL AS ok
  FROM resolved r)
SELECT id, delivery_id, courier_key, order_ref IS NULL AS order_missing, courier_ref IS NULL AS courier_missing,
       address_ref IS NULL AS address_missing
FROM c WHERE NOT ok AND batch = (SELECT min(batch) FROM c WHERE NOT ok)
