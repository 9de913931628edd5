SELECT t.courier_id, t.settlement_year, t.settlement_month, t.orders_count,
       CAST(round(any_value(p.payout), 2) AS DECIMAL(19, 2)) AS courier_order_sum,
       CAST(round(sum(greatest(share * f.sum, minimum)), 2) AS DECIMAL(19, 2)) AS per_order_sum,
       CAST(round(sum(greatest(share * f.sum, minimum)) - any_value(p.payout), 2) AS DECIMAL(19, 2)) AS gap
FROM (SELECT *, CASE tier WHEN 1 THEN 0.05 WHEN 2 THEN 0.07 WHEN 3 THEN 0.08 ELSE 0.10 END AS share,
             CASE tier WHEN 1 THEN 100 WHEN 2 THEN 150 WHEN 3 THEN 175 ELSE 200 END AS minimum FROM tiered) t
JOIN paid p USING (courier_id, settlement_year, settlement_month)
JOIN fct_deliveries f ON f.courier_id = t.courier_id AND year(f.order_ts) = t.settlement_year
 AND month(f.order_ts) = t.settlement_month
GROUP BY ALL
