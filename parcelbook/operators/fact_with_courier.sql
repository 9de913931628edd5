SELECT f.id, f.courier_id, c.name AS courier_name, f.order_ts, f.sum, f.rate, f.tip_sum
FROM fct_deliveries f LEFT JOIN dim_couriers c ON c.id = f.courier_id
