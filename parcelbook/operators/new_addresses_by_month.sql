SELECT CAST(year(p.order_ts) AS INTEGER) AS settlement_year, CAST(month(p.order_ts) AS INTEGER) AS settlement_month,
       CAST(count(*) AS BIGINT) AS new_addresses
FROM dim_addresses a JOIN parsed p ON p.id = a.id
GROUP BY ALL
