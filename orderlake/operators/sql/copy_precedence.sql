ingest_batch, customer_id, product_id, product_name, category, channel, quantity, unit_price, currency, country,
ingest_ts, source_file
