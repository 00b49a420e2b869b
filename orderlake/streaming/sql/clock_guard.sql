WITH bronze AS (SELECT * FROM order_updates WHERE event_time <= ingest_ts + INTERVAL 60 MINUTE),
-- include: operators/refined_events,
delivered AS (SELECT *, CAST(timezone('UTC', ingest_ts) AS DATE) AS delivery FROM judged),
watermarks AS (
    SELECT delivery,
           max(max(event_time)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 72 HOUR AS watermark
    FROM delivered
    GROUP BY delivery
)
SELECT order_id, event_time, status, min(delivery) AS delivery_date
FROM delivered JOIN watermarks USING (delivery)
WHERE is_valid AND (event_time <= watermark) IS NOT TRUE
GROUP BY ALL
