SELECT 'couriers' AS feed, seq, CAST(count(*) AS BIGINT) AS copies, count(DISTINCT payload) = 1 AS same_payload
FROM courier_feed GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'deliveries', seq, CAST(count(*) AS BIGINT), count(DISTINCT payload) = 1
FROM delivery_feed GROUP BY seq HAVING count(*) > 1
