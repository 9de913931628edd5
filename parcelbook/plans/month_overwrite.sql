-- The latest stored month is replaced by a fresh settlement; other months stay as stored.
SELECT courier_id, courier_name, settlement_year, settlement_month, orders_count, orders_total_sum, rate_avg,
       order_processing_fee, courier_order_sum, courier_tips_sum, courier_reward_sum
FROM settled_ledger
WHERE (settlement_year, settlement_month) <> (SELECT max((settlement_year, settlement_month)) FROM settled_ledger)
UNION ALL
SELECT * FROM full_ledger
WHERE (settlement_year, settlement_month) = (SELECT max((settlement_year, settlement_month)) FROM settled_ledger)
