SELECT id, delivery_id, courier_key, order_ref IS NULL AS order_missing, courier_ref IS NULL AS courier_missing,
       address_ref IS NULL AS address_missing
FROM resolved WHERE order_ref IS NULL OR courier_ref IS NULL OR address_ref IS NULL
