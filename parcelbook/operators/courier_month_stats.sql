SELECT courier_id, settlement_year, settlement_month, orders_count,
       CAST(total AS DECIMAL(19, 2)) AS orders_total_sum, rate_sum, CAST(tips AS DECIMAL(19, 2)) AS courier_tips_sum
FROM month_stats
