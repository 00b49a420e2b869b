WITH bronze AS (SELECT * FROM stream_events),
-- include: operators/refined_events,
delivered AS (SELECT *, time_bucket(INTERVAL 1 HOUR, ingest_ts) AS delivery FROM judged),
watermarks AS (
    SELECT delivery,
           max(max(event_time)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 10 MINUTE AS watermark
    FROM delivered
    GROUP BY delivery
)
SELECT order_id, event_time, status, min(delivery) AS delivery_hour
FROM delivered JOIN watermarks USING (delivery)
WHERE is_valid AND (event_time <= watermark) IS NOT TRUE
GROUP BY ALL
