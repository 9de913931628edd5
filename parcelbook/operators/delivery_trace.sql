SELECT c.seq,
       CASE WHEN c.reason IS NOT NULL THEN 'unstageable' WHEN s.id <> c.seq THEN 'order_repeated'
            WHEN NOT p.delivery_ok THEN 'delivery_invalid' WHEN w.id <> c.seq THEN 'delivery_repeated'
            WHEN f.id IS NULL THEN 'held' ELSE 'fact' END AS outcome,
       CASE WHEN s.id <> c.seq THEN s.id WHEN p.delivery_ok AND w.id <> c.seq THEN w.id END AS kept_seq,
       CAST(year(f.order_ts) AS INTEGER) AS settlement_year, CAST(month(f.order_ts) AS INTEGER) AS settlement_month
FROM df_class c
LEFT JOIN stg_deliveries s ON s.object_key = c.object_key
LEFT JOIN parsed_ok p ON p.id = c.seq
LEFT JOIN delivery_winners w ON w.delivery_id = p.delivery_id
LEFT JOIN fct_deliveries f ON f.id = c.seq
