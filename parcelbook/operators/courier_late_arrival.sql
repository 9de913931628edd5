SELECT c.courier_id AS courier_key, s.fetched_at AS courier_fetched_at, min(p.fetched_at) AS first_delivery_fetched_at,
       CAST(count(*) FILTER (WHERE p.fetched_at < s.fetched_at) AS BIGINT) AS deliveries_before
FROM dim_couriers c JOIN stg_couriers s ON s.id = c.id JOIN parsed p ON p.courier_id = c.courier_id
GROUP BY c.courier_id, s.fetched_at
HAVING s.fetched_at > min(p.fetched_at)
