WITH bronze AS (SELECT * FROM stream_events),
-- include: operators/refined_events,
clocks AS (
    SELECT ingest_ts,
           max(max(event_time)) OVER (ORDER BY ingest_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM bronze
    GROUP BY ingest_ts
),
delays AS (SELECT unnest([0, 1, 2, 5, 10, 15, 30, 60, 120]) AS delay_minutes)
SELECT delay_minutes, (SELECT count(*) FROM valid) AS valid_rows, count(event_time) AS late_rows,
       coalesce(sum(cents), 0) / 100 AS late_amount,
       count(event_time) / nullif((SELECT count(*) FROM valid), 0) AS late_share
FROM delays LEFT JOIN (valid JOIN clocks USING (ingest_ts)) ON event_time <= clock - to_minutes(delay_minutes)
GROUP BY delay_minutes
