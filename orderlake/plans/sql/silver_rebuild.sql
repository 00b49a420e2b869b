WITH bronze AS (SELECT * FROM order_events),
-- include: operators/refined_events
SELECT * EXCLUDE (cents) FROM silver
