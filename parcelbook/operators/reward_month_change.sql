SELECT courier_id, settlement_year, settlement_month, courier_reward_sum,
       lag(settlement_year) OVER w AS prev_year, lag(settlement_month) OVER w AS prev_month,
       lag(courier_reward_sum) OVER w AS prev_reward,
       CAST(courier_reward_sum - lag(courier_reward_sum) OVER w AS DECIMAL(19, 2)) AS change
FROM full_ledger
WINDOW w AS (PARTITION BY courier_id ORDER BY settlement_year, settlement_month)
