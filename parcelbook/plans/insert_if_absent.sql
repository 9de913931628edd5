-- Staging from rows landed up to 2024-01-01, then the later rows' first row per new order.
WITH before AS (
  SELECT seq AS id, object_key, payload AS object_value
  FROM (SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY seq) AS rn
        FROM df_class WHERE reason IS NULL AND fetched_at <= TIMESTAMP '2024-01-01 00:00:00') WHERE rn = 1),
later AS (
  SELECT seq AS id, object_key, payload AS object_value
  FROM (SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY seq) AS rn
        FROM df_class WHERE reason IS NULL AND fetched_at > TIMESTAMP '2024-01-01 00:00:00') WHERE rn = 1)
SELECT * FROM before
UNION ALL
SELECT * FROM later WHERE object_key NOT IN (SELECT object_key FROM before)
