-- The month of the newest order.
SELECT * FROM full_ledger
WHERE (settlement_year, settlement_month) =
      (SELECT (CAST(year(max(order_ts)) AS INTEGER), CAST(month(max(order_ts)) AS INTEGER)) FROM fct_deliveries)
