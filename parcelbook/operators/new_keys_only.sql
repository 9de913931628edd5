SELECT DISTINCT seq, object_key AS order_id, payload
FROM df_class
WHERE reason IS NULL AND fetched_at > TIMESTAMP '2024-01-01 00:00:00'
  AND object_key NOT IN (SELECT object_key FROM df_class WHERE reason IS NULL AND fetched_at <= TIMESTAMP '2024-01-01 00:00:00')
