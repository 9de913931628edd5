SELECT coalesce(s.courier_id, f.courier_id) AS courier_id, coalesce(s.settlement_year, f.settlement_year) AS settlement_year,
       coalesce(s.settlement_month, f.settlement_month) AS settlement_month,
       CASE WHEN s.courier_id IS NULL THEN 'added' WHEN f.courier_id IS NULL THEN 'removed' ELSE 'changed' END AS status,
       s.courier_reward_sum AS stored_reward, f.courier_reward_sum AS fresh_reward
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY courier_id, settlement_year, settlement_month ORDER BY id DESC) AS rn
                     FROM settled_ledger) WHERE rn = 1) s
FULL JOIN (SELECT * FROM full_ledger
           WHERE (settlement_year, settlement_month) IN (SELECT (settlement_year, settlement_month) FROM settled_ledger)) f
  ON s.courier_id = f.courier_id AND s.settlement_year = f.settlement_year AND s.settlement_month = f.settlement_month
WHERE s.courier_id IS NULL OR f.courier_id IS NULL
   OR s.orders_count IS DISTINCT FROM f.orders_count OR s.orders_total_sum IS DISTINCT FROM f.orders_total_sum
   OR s.rate_avg IS DISTINCT FROM f.rate_avg OR s.order_processing_fee IS DISTINCT FROM f.order_processing_fee
   OR s.courier_order_sum IS DISTINCT FROM f.courier_order_sum OR s.courier_tips_sum IS DISTINCT FROM f.courier_tips_sum
   OR s.courier_reward_sum IS DISTINCT FROM f.courier_reward_sum
