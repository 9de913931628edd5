SELECT seq, fetched_at, payload FROM delivery_feed
WHERE seq > coalesce((
  SELECT CAST(json_extract_string(workflow_settings, '$.deliveries_offset') AS BIGINT)
  FROM cursor_log WHERE layer = 'stg' AND workflow_key = 'deliveries_offset' ORDER BY id DESC LIMIT 1), 0)
