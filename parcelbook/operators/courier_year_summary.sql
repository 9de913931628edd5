SELECT courier_id, settlement_year, max(courier_name) AS courier_name, CAST(count(*) AS BIGINT) AS months,
       CAST(sum(orders_count) AS BIGINT) AS orders_count, CAST(sum(orders_total_sum) AS DECIMAL(19, 2)) AS orders_total_sum,
       CAST(sum(courier_tips_sum) AS DECIMAL(19, 2)) AS courier_tips_sum,
       CAST(sum(courier_reward_sum) AS DECIMAL(19, 2)) AS courier_reward_sum
FROM full_ledger GROUP BY courier_id, settlement_year
