SELECT * FROM full_ledger
WHERE (settlement_year, settlement_month) IN (
  SELECT (s.settlement_year, s.settlement_month)
  FROM (SELECT settlement_year, settlement_month, max(settled_at) AS last_settled
        FROM settled_ledger GROUP BY ALL) s
  JOIN (SELECT CAST(year(f.order_ts) AS INTEGER) AS settlement_year, CAST(month(f.order_ts) AS INTEGER) AS settlement_month,
               p.fetched_at
        FROM fct_deliveries f JOIN parsed p ON p.id = f.id) l
    ON l.settlement_year = s.settlement_year AND l.settlement_month = s.settlement_month
  WHERE l.fetched_at > s.last_settled)
