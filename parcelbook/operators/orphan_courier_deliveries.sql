SELECT courier_id AS courier_key, CAST(count(*) AS BIGINT) AS deliveries, min(id) AS first_id, max(id) AS last_id
FROM parsed WHERE courier_id IS NOT NULL AND courier_id NOT IN (SELECT courier_id FROM dim_couriers)
GROUP BY courier_id
