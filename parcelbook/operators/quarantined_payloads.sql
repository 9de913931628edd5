SELECT DISTINCT 'couriers' AS feed, seq, reason FROM cf_class WHERE reason IS NOT NULL
UNION ALL
SELECT DISTINCT 'deliveries', seq, reason FROM df_class WHERE reason IS NOT NULL
