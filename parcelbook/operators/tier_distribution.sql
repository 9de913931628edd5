SELECT l.settlement_year, l.settlement_month, t.tier, CAST(count(*) AS BIGINT) AS couriers,
       CAST(count(*) FILTER (WHERE t.minimum * CAST(t.orders_count AS DECIMAL(20, 0)) >= t.share * t.total) AS BIGINT) AS on_minimum,
       CAST(sum(l.courier_order_sum) AS DECIMAL(19, 2)) AS payout_sum
FROM full_ledger l
JOIN (SELECT *, CASE tier WHEN 1 THEN 0.05 WHEN 2 THEN 0.07 WHEN 3 THEN 0.08 ELSE 0.10 END AS share,
                CASE tier WHEN 1 THEN 100 WHEN 2 THEN 150 WHEN 3 THEN 175 ELSE 200 END AS minimum FROM tiered) t
  USING (courier_id, settlement_year, settlement_month)
GROUP BY l.settlement_year, l.settlement_month, t.tier
