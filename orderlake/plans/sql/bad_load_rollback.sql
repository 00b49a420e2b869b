WITH earlier AS (
    WITH bronze AS (SELECT * FROM order_events),
    -- include: operators/refined_events
    SELECT * FROM silver
),
later AS (
    WITH bronze AS (SELECT * FROM order_events WHERE CAST(timezone('UTC', ingest_ts) AS DATE) <> DATE '2025-04-13'),
    -- include: operators/refined_events
    SELECT * FROM silver
)
SELECT order_id, event_time, status,
       CASE WHEN later.is_current IS NULL THEN 'delete'
            WHEN CAST(timezone('UTC', earlier.ingest_ts) AS DATE) = DATE '2025-04-13' THEN 'replace'
            WHEN later.is_current AND NOT earlier.is_current THEN 'promote' END AS change_type,
       earlier.is_current AS was_current, later.customer_id, later.gross_amount, later.source_file, later.is_current
FROM earlier LEFT JOIN later USING (order_id, event_time, status)
WHERE change_type IS NOT NULL
