WITH bronze AS (SELECT * FROM stream_events),
-- include: operators/refined_events,
delivered AS (SELECT *, time_bucket(INTERVAL 1 HOUR, ingest_ts) AS delivery FROM silver),
watermarks AS (
    SELECT delivery,
           max(max(event_time)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 10 MINUTE AS watermark
    FROM delivered
    GROUP BY delivery
),
counted AS (
    SELECT * FROM delivered JOIN watermarks USING (delivery)
    WHERE (time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE <= watermark) IS NOT TRUE
),
-- include: operators/window_kpis
SELECT * FROM closed_kpis
