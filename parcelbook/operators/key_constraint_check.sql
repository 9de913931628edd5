SELECT 'duplicate_key' AS "check", CAST(NULL AS VARCHAR) AS column_name, courier_id, settlement_year, settlement_month,
       CAST(count(*) AS BIGINT) AS rows
FROM settled_ledger GROUP BY courier_id, settlement_year, settlement_month HAVING count(*) > 1
UNION ALL
SELECT 'null', column_name, NULL, NULL, NULL, rows FROM (
  UNPIVOT (SELECT count(*) - count(id) AS id, count(*) - count(courier_id) AS courier_id,
                  count(*) - count(courier_name) AS courier_name, count(*) - count(settlement_year) AS settlement_year,
                  count(*) - count(settlement_month) AS settlement_month, count(*) - count(orders_count) AS orders_count,
                  count(*) - count(orders_total_sum) AS orders_total_sum, count(*) - count(rate_avg) AS rate_avg,
                  count(*) - count(order_processing_fee) AS order_processing_fee,
                  count(*) - count(courier_order_sum) AS courier_order_sum,
                  count(*) - count(courier_tips_sum) AS courier_tips_sum,
                  count(*) - count(courier_reward_sum) AS courier_reward_sum,
                  count(*) - count(settled_at) AS settled_at FROM settled_ledger)
  ON COLUMNS(*) INTO NAME column_name VALUE rows)
WHERE rows > 0
