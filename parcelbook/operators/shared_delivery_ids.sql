SELECT delivery_id, CAST(count(*) AS BIGINT) AS orders, min(id) AS first_id, arg_min(order_id, id) AS fact_order_key
FROM parsed WHERE delivery_id IS NOT NULL GROUP BY delivery_id HAVING count(*) >= 2
