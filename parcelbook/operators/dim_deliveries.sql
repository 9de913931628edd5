SELECT id, delivery_id, delivery_ts, rate, tip_sum FROM dim_deliveries
