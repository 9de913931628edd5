SELECT settlement_year, settlement_month, CAST(count(*) AS BIGINT) AS facts,
       CAST(count(*) FILTER (WHERE fetched_at > settle) AS BIGINT) AS late,
       count(*) FILTER (WHERE fetched_at > settle) / count(*) AS late_share
FROM (SELECT CAST(year(f.order_ts) AS INTEGER) AS settlement_year, CAST(month(f.order_ts) AS INTEGER) AS settlement_month,
             p.fetched_at, date_trunc('month', f.order_ts) + INTERVAL 1 MONTH + INTERVAL 9 DAY + INTERVAL 150 MINUTE AS settle
      FROM fct_deliveries f JOIN parsed p ON p.id = f.id)
GROUP BY ALL
