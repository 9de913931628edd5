SELECT id, expected_fee, expected_order_sum, expected_reward FROM (
  SELECT id, order_processing_fee, courier_order_sum, courier_reward_sum,
         CAST(round(CAST(orders_total_sum AS DECIMAL(20, 2)) * 0.25, 2) AS DECIMAL(19, 2)) AS expected_fee,
         CAST(round(payout, 2) AS DECIMAL(19, 2)) AS expected_order_sum,
         CAST(round(payout + CAST(courier_tips_sum AS DECIMAL(20, 2)) * 0.95, 2) AS DECIMAL(19, 2)) AS expected_reward
  FROM (
    SELECT *, greatest(
             CASE WHEN rate_avg >= 4.9 THEN 0.10 WHEN rate_avg >= 4.5 THEN 0.08 WHEN rate_avg >= 4 THEN 0.07 ELSE 0.05 END
               * CAST(orders_total_sum AS DECIMAL(20, 2)),
             CASE WHEN rate_avg >= 4.9 THEN 200 WHEN rate_avg >= 4.5 THEN 175 WHEN rate_avg >= 4 THEN 150 ELSE 100 END
               * CAST(orders_count AS DECIMAL(20, 0))) AS payout
    FROM settled_ledger))
WHERE expected_fee IS DISTINCT FROM order_processing_fee
   OR expected_order_sum IS DISTINCT FROM courier_order_sum
   OR expected_reward IS DISTINCT FROM courier_reward_sum
