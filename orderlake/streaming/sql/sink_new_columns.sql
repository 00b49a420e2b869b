SELECT source_file, count(*) AS row_count, count(coupon_code) AS coupon_rows, sum(shipping_fee) AS shipping_fees
FROM (SELECT * FROM order_events UNION ALL BY NAME SELECT * FROM order_updates)
GROUP BY source_file
