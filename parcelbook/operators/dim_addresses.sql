SELECT id, address FROM dim_addresses
