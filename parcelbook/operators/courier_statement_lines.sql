SELECT f.id, f.courier_id, l.courier_name, l.settlement_year, l.settlement_month, o.order_id AS order_key, f.order_ts,
       f.delivery_ts, a.address, f.rate, f.sum, f.tip_sum,
       CAST(CASE t.tier WHEN 1 THEN 0.05 WHEN 2 THEN 0.07 WHEN 3 THEN 0.08 ELSE 0.10 END AS DECIMAL(19, 2)) AS payout_share,
       CAST(CASE t.tier WHEN 1 THEN 100 WHEN 2 THEN 150 WHEN 3 THEN 175 ELSE 200 END AS DECIMAL(19, 2)) AS order_minimum,
       l.orders_count, l.courier_order_sum
FROM fct_deliveries f
JOIN dim_orders o ON o.id = f.order_id
JOIN dim_addresses a ON a.id = f.address_id
JOIN full_ledger l ON l.courier_id = f.courier_id AND l.settlement_year = year(f.order_ts) AND l.settlement_month = month(f.order_ts)
JOIN tiered t ON t.courier_id = l.courier_id AND t.settlement_year = l.settlement_year AND t.settlement_month = l.settlement_month
