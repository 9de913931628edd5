SELECT f.id, f.courier_id, s.settlement_year, s.settlement_month, s.orders_count,
       CAST(s.total AS DECIMAL(19, 2)) AS orders_total_sum,
       CAST(CAST((200 * s.rate_sum + s.orders_count) // (2 * s.orders_count) AS DECIMAL(38, 0)) / 100 AS DECIMAL(19, 2)) AS rate_avg,
       CAST(s.tips AS DECIMAL(19, 2)) AS courier_tips_sum
FROM fct_deliveries f
JOIN month_stats s ON s.courier_id = f.courier_id
 AND s.settlement_year = year(f.order_ts) AND s.settlement_month = month(f.order_ts)
