WITH bronze AS (SELECT * FROM order_events),
-- include: operators/refined_events,
in_berlin AS (SELECT * REPLACE (CAST(timezone('Europe/Berlin', event_time) AS DATE) AS event_date) FROM live)
SELECT * FROM (
    WITH live AS (SELECT * FROM in_berlin)
    -- include: operators/daily_sales
)
