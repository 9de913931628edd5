SELECT layer, workflow_key,
       CAST(TRY_CAST(json_extract_string(workflow_settings, '$."' || workflow_key || '"') AS DOUBLE) AS BIGINT) AS position,
       saved_at, id
FROM (SELECT *, row_number() OVER (PARTITION BY layer, workflow_key ORDER BY id DESC) AS rn FROM cursor_log)
WHERE rn = 1
