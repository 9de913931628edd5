SELECT settlement_year, settlement_month, CAST(rank AS INTEGER) AS rank, courier_id, courier_name, courier_reward_sum
FROM (SELECT *, row_number() OVER (PARTITION BY settlement_year, settlement_month
                                   ORDER BY courier_reward_sum DESC, courier_id) AS rank FROM full_ledger)
WHERE rank <= 10
