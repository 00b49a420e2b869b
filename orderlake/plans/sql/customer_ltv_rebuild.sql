WITH bronze AS (SELECT * FROM order_events),
-- include: operators/refined_events
-- include: operators/customer_value
