SELECT p.id, d.id AS delivery_ref, o.id AS order_ref, c.id AS courier_ref, a.id AS address_ref
FROM parsed_ok p
LEFT JOIN dim_deliveries d ON d.delivery_id = p.delivery_id
LEFT JOIN dim_orders o ON o.order_id = p.order_id
LEFT JOIN dim_couriers c ON c.courier_id = p.courier_id
LEFT JOIN dim_addresses a ON a.address = p.address
