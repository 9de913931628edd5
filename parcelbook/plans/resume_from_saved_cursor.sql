WITH c AS (
  SELECT coalesce((SELECT CAST(json_extract_string(workflow_settings, '$.deliveries_offset') AS BIGINT)
                   FROM cursor_log WHERE layer = 'stg' AND workflow_key = 'deliveries_offset' ORDER BY id DESC LIMIT 1), 0) AS pos)
SELECT seq AS id, object_key, payload AS object_value
FROM (SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY seq) AS rn
      FROM df_class WHERE reason IS NULL AND seq > (SELECT pos FROM c)) 
WHERE rn = 1
  AND object_key NOT IN (SELECT object_key FROM df_class WHERE reason IS NULL AND seq <= (SELECT pos FROM c))
