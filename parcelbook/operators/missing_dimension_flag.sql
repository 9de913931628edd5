SELECT id, CASE WHEN order_ref IS NULL OR courier_ref IS NULL OR address_ref IS NULL THEN 1 ELSE 0 END AS nodata
FROM resolved
