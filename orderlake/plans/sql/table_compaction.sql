SELECT * EXCLUDE (source_file), CAST(timezone('UTC', event_time) AS DATE) AS event_date, source_file FROM stream_events
