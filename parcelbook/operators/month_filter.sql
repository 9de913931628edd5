SELECT * FROM fct_deliveries
WHERE date_trunc('month', order_ts) = (SELECT date_trunc('month', max(order_ts)) FROM fct_deliveries)
