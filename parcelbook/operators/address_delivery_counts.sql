SELECT f.address_id, a.address, CAST(count(*) AS BIGINT) AS deliveries, CAST(count(DISTINCT f.courier_id) AS BIGINT) AS couriers,
       min(f.order_ts) AS first_order_ts, max(f.order_ts) AS last_order_ts
FROM fct_deliveries f LEFT JOIN dim_addresses a ON a.id = f.address_id
GROUP BY f.address_id, a.address
