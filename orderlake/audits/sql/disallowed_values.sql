WITH bronze AS (SELECT * FROM order_events),
-- include: operators/refined_events,
findings AS (
    SELECT 'status' AS field_name, status AS bad_value, order_id, ingest_ts FROM cleaned
    WHERE status IN ('placed', 'paid', 'shipped', 'delivered', 'cancelled', 'returned') IS NOT TRUE
    UNION ALL
    SELECT 'channel', channel, order_id, ingest_ts FROM cleaned
    WHERE channel IN ('web', 'mobile', 'store', 'marketplace') IS NOT TRUE
    UNION ALL
    SELECT 'currency', currency, order_id, ingest_ts FROM cleaned WHERE currency IN ('USD', 'EUR', 'MXN') IS NOT TRUE
)
SELECT field_name, bad_value, count(*) AS row_count, count(DISTINCT nullif(order_id, '')) AS orders,
       min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen
FROM findings
GROUP BY ALL
