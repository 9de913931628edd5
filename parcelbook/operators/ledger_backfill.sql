SELECT * FROM full_ledger WHERE settlement_year * 100 + settlement_month >= 202210
