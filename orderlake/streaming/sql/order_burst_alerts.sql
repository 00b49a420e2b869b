WITH bronze AS (SELECT * FROM stream_events),
-- include: operators/refined_events,
placed AS (SELECT * FROM silver WHERE status = 'placed' AND customer_id NOT IN ('CU-GUEST', '', 'CU-ERASED')),
windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest([0, 5, 10])) AS window_start FROM placed
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, customer_id,
       count(*) AS orders, sum(cents) / 100 AS placed_amount
FROM (SELECT window_start, customer_id, order_id, max(cents) AS cents FROM windowed GROUP BY ALL)
WHERE window_end <= (SELECT max(event_time) - INTERVAL 10 MINUTE FROM placed)
GROUP BY ALL
HAVING orders >= 3
