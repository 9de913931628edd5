SELECT CAST(year(order_ts) AS INTEGER) AS settlement_year, CAST(month(order_ts) AS INTEGER) AS settlement_month, rate,
       CAST(count(*) AS BIGINT) AS deliveries
FROM fct_deliveries GROUP BY ALL
