WITH trips AS (
    SELECT id, courier_id, year(order_ts) AS y, month(order_ts) AS m, order_ts, delivery_ts
    FROM fct_deliveries WHERE delivery_ts > order_ts
),
reached AS (  -- the latest delivery among the orders that started earlier
    SELECT *, max(delivery_ts) OVER (PARTITION BY courier_id, y, m ORDER BY order_ts, id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until FROM trips
),
busy AS (
    SELECT courier_id, y, m,
           sum(greatest(0, epoch_us(delivery_ts) - epoch_us(greatest(order_ts, coalesce(busy_until, order_ts))))) / 3600000000.0 AS hours
    FROM reached GROUP BY ALL
),
at_once AS (  -- the number under way is highest at some order's start
    SELECT courier_id, y, m, max(n) AS most FROM (
        SELECT a.courier_id, a.y, a.m, a.id, count(*) AS n
        FROM trips a JOIN trips b ON a.courier_id = b.courier_id AND a.y = b.y AND a.m = b.m
         AND b.order_ts <= a.order_ts AND b.delivery_ts > a.order_ts
        GROUP BY ALL) GROUP BY ALL
)
SELECT l.courier_id, settlement_year, settlement_month, orders_count, courier_reward_sum,
       CAST(coalesce(hours, 0) AS DOUBLE) AS busy_hours, CAST(coalesce(most, 0) AS BIGINT) AS most_at_once,
       CASE WHEN hours > 0 THEN CAST(courier_reward_sum AS DOUBLE) / CAST(hours AS DOUBLE) END AS reward_per_hour
FROM full_ledger l
LEFT JOIN busy b ON b.courier_id = l.courier_id AND b.y = settlement_year AND b.m = settlement_month
LEFT JOIN at_once o ON o.courier_id = l.courier_id AND o.y = settlement_year AND o.m = settlement_month
