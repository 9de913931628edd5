SELECT id, order_id, order_ts, sum FROM dim_orders
