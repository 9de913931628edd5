SELECT * FROM fct_deliveries
