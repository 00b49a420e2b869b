SELECT * EXCLUDE (ingest_ts, source_file) FROM order_events
