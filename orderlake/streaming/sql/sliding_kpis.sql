WITH bronze AS (SELECT * FROM stream_events),
-- include: operators/refined_events,
windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest([0, 5, 10])) AS window_start FROM silver
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, channel,
       count(*) AS event_count,
       count(*) FILTER (status = 'placed') AS placed,
       count(*) FILTER (status = 'paid') AS paid,
       count(*) FILTER (status = 'cancelled') AS cancelled,
       coalesce(sum(cents) FILTER (status = 'paid'), 0) / 100 AS paid_revenue
FROM windowed
WHERE window_end <= (SELECT max(event_time) - INTERVAL 10 MINUTE FROM silver)
GROUP BY ALL
