SELECT * EXCLUDE (source_file, coupon_code, shipping_fee),
       CAST(timezone('UTC', event_time) AS DATE) AS event_date, source_file, coupon_code, shipping_fee
FROM (SELECT * FROM order_events UNION ALL BY NAME SELECT * FROM order_updates)
