SELECT 'couriers' AS feed, CAST(count(DISTINCT seq) AS BIGINT) AS rows_read,
       CAST(count(DISTINCT seq) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rows_rejected,
       (SELECT CAST(count(*) AS BIGINT) FROM stg_couriers) AS rows_inserted,
       (SELECT CAST(count(*) AS BIGINT) FROM stg_couriers) AS inserted_cursor,
       (SELECT CAST(coalesce(max(id), 0) AS BIGINT) FROM stg_couriers) AS high_water_mark,
       CAST(coalesce(max(seq), 0) AS BIGINT) AS position_read
FROM cf_class
UNION ALL
SELECT 'deliveries', CAST(count(DISTINCT seq) AS BIGINT),
       CAST(count(DISTINCT seq) FILTER (WHERE reason IS NOT NULL) AS BIGINT),
       (SELECT CAST(count(*) AS BIGINT) FROM stg_deliveries),
       (SELECT CAST(count(*) AS BIGINT) FROM stg_deliveries),
       (SELECT CAST(coalesce(max(id), 0) AS BIGINT) FROM stg_deliveries),
       CAST(coalesce(max(seq), 0) AS BIGINT)
FROM df_class
