SELECT * FROM full_ledger
