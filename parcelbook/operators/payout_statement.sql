SELECT l.courier_id, l.courier_name, l.settlement_year, l.settlement_month, l.orders_count, l.orders_total_sum,
       t.rate_sum, l.rate_avg, t.tier,
       CAST(CASE t.tier WHEN 1 THEN 0.05 WHEN 2 THEN 0.07 WHEN 3 THEN 0.08 ELSE 0.10 END AS DECIMAL(9, 4)) AS share,
       CAST(CASE t.tier WHEN 1 THEN 100 WHEN 2 THEN 150 WHEN 3 THEN 175 ELSE 200 END AS DECIMAL(19, 2)) AS minimum_per_order,
       CASE WHEN (CASE t.tier WHEN 1 THEN 100 WHEN 2 THEN 150 WHEN 3 THEN 175 ELSE 200 END) * CAST(t.orders_count AS DECIMAL(20, 0))
                 >= (CASE t.tier WHEN 1 THEN 0.05 WHEN 2 THEN 0.07 WHEN 3 THEN 0.08 ELSE 0.10 END) * t.total
            THEN 'minimum' ELSE 'share' END AS paid_by,
       l.courier_order_sum, l.courier_tips_sum, l.courier_reward_sum
FROM full_ledger l JOIN tiered t USING (courier_id, settlement_year, settlement_month)
