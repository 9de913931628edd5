SELECT id, order_id, order_ts, delivery_id, courier_id, address, delivery_ts, rate, sum, tip_sum FROM parsed
