SELECT id, courier_id, name FROM dim_couriers
