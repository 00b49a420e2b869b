-- Every valid copy. The stream keeps exactly one of them for each order_id, event_time and status.
WITH bronze AS (SELECT * FROM stream_events),
-- include: operators/refined_events
SELECT * EXCLUDE (cents), true AS is_current FROM valid
