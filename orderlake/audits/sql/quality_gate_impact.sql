WITH grades AS (
    -- include: audits/source_file_quality_gate
),
earlier AS (
    WITH bronze AS (SELECT * FROM order_events),
    -- include: operators/refined_events
    -- include: operators/daily_sales
),
later AS (
    WITH bronze AS (SELECT * FROM order_events WHERE source_file IN (SELECT source_file FROM grades WHERE passed)),
    -- include: operators/refined_events
    -- include: operators/daily_sales
),
-- include: operators/restatements
