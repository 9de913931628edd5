SELECT l.object_key AS courier_key, f.seq AS first_seq, f.name AS first_name, l.seq AS later_seq, l.name AS later_name
FROM (SELECT seq, object_key, CASE WHEN json_type(pj, '$.name') = 'VARCHAR' THEN pj ->> '$.name' END AS name
      FROM cf_class JOIN cf_valid USING (seq, fetched_at, payload) WHERE reason IS NULL) l
JOIN (SELECT * FROM (
        SELECT seq, object_key, CASE WHEN json_type(pj, '$.name') = 'VARCHAR' THEN pj ->> '$.name' END AS name,
               row_number() OVER (PARTITION BY object_key ORDER BY seq) AS rn
        FROM cf_class JOIN cf_valid USING (seq, fetched_at, payload) WHERE reason IS NULL) WHERE rn = 1) f
  ON f.object_key = l.object_key AND l.seq > f.seq
WHERE l.name IS DISTINCT FROM f.name
