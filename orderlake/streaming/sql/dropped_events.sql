WITH kept AS (
    -- include: streaming/silver_late_events
),
bronze AS (SELECT * FROM stream_events),
-- include: operators/refined_events
SELECT order_id, event_time, status, customer_id, gross_amount, ingest_ts, source_file
FROM silver ANTI JOIN kept USING (order_id, event_time, status)
