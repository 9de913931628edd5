SELECT id, courier_id, settlement_year, settlement_month FROM settled_ledger
WHERE courier_id NOT IN (SELECT id FROM dim_couriers)
