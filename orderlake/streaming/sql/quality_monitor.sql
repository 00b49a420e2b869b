WITH bronze AS (SELECT * FROM stream_events),
-- include: operators/refined_events
SELECT time_bucket(INTERVAL 5 MINUTE, ingest_ts) AS window_start,
       -- include: operators/reason_counts,
       (row_count - valid_rows) * 10 > row_count AS alert
FROM judged
GROUP BY window_start
