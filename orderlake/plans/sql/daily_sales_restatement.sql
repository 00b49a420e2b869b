WITH earlier AS (
    WITH bronze AS (SELECT * FROM order_events),
    -- include: operators/refined_events
    -- include: operators/daily_sales
),
later AS (
    WITH bronze AS (SELECT * FROM order_events UNION ALL BY NAME SELECT * FROM order_updates),
    -- include: operators/refined_events
    -- include: operators/daily_sales
),
-- include: operators/restatements
