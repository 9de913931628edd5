SELECT id, 'order_id' AS key_name, order_id AS key_value FROM fct_deliveries WHERE order_id NOT IN (SELECT id FROM dim_orders)
UNION ALL
SELECT id, 'courier_id', courier_id FROM fct_deliveries WHERE courier_id NOT IN (SELECT id FROM dim_couriers)
UNION ALL
SELECT id, 'address_id', address_id FROM fct_deliveries WHERE address_id NOT IN (SELECT id FROM dim_addresses)
