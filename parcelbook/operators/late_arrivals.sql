SELECT id, order_key, order_ts, fetched_at, settlement_year, settlement_month,
       CAST(floor(epoch_us(fetched_at - settle) / 3600000000) AS BIGINT) AS hours_late
FROM (SELECT id, order_id AS order_key, order_ts, fetched_at,
             CAST(year(order_ts) AS INTEGER) AS settlement_year, CAST(month(order_ts) AS INTEGER) AS settlement_month,
             date_trunc('month', order_ts) + INTERVAL 1 MONTH + INTERVAL 9 DAY + INTERVAL 150 MINUTE AS settle
      FROM parsed WHERE order_ts IS NOT NULL)
WHERE fetched_at > settle
