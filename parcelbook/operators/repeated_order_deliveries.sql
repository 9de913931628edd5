SELECT d.object_key AS order_key, k.seq AS kept_seq, d.seq AS dropped_seq,
       k.delivery_id AS kept_delivery_id, d.delivery_id AS dropped_delivery_id
FROM (SELECT c.seq, c.object_key, CASE WHEN json_type(v.pj, '$.delivery_id') = 'VARCHAR' THEN v.pj ->> '$.delivery_id' END AS delivery_id
      FROM df_class c JOIN df_valid v USING (seq, fetched_at, payload) WHERE c.reason IS NULL) d
JOIN (SELECT * FROM (
        SELECT c.seq, c.object_key, CASE WHEN json_type(v.pj, '$.delivery_id') = 'VARCHAR' THEN v.pj ->> '$.delivery_id' END AS delivery_id,
               row_number() OVER (PARTITION BY c.object_key ORDER BY c.seq) AS rn
        FROM df_class c JOIN df_valid v USING (seq, fetched_at, payload) WHERE c.reason IS NULL) WHERE rn = 1) k
  ON k.object_key = d.object_key AND d.seq > k.seq
