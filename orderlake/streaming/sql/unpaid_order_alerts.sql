WITH bronze AS (SELECT * FROM stream_events),
-- include: operators/refined_events
SELECT order_id, event_time AS placed_ts, event_time + INTERVAL 30 MINUTE AS deadline
FROM silver AS placed
WHERE status = 'placed'
  AND deadline < (SELECT max(event_time) - INTERVAL 10 MINUTE FROM valid)
  AND NOT EXISTS (
      SELECT 1 FROM valid AS settled
      WHERE settled.order_id = placed.order_id
        AND settled.status IN ('paid', 'cancelled')
        AND settled.event_time BETWEEN placed.event_time AND placed.event_time + INTERVAL 30 MINUTE
  )
