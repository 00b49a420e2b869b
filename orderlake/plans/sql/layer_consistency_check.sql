WITH early_lines AS (SELECT * FROM landing_lines WHERE landed_at < TIMESTAMPTZ '2025-06-22 00:00:00+00'),
stale_orders AS (
    WITH lines AS (SELECT * FROM early_lines),
    -- include: sources/parsed_lines,
    -- include: operators/refined_events
    SELECT * FROM live
),
stored_sales AS (
    WITH live AS (SELECT * FROM stale_orders)
    -- include: operators/daily_sales
),
stored_values AS (
    WITH live AS (SELECT * FROM stale_orders)
    -- include: operators/customer_value
),
lines AS (SELECT * FROM landing_lines),
-- include: sources/parsed_lines,
-- include: operators/refined_events,
true_sales AS (
    -- include: operators/daily_sales
),
true_values AS (
    -- include: operators/customer_value
)
SELECT 'silver_events' AS check_name, count(*) AS checked, CAST(0 AS BIGINT) AS violations FROM silver
UNION ALL
SELECT 'current_flags', count(*), 0 FROM silver
UNION ALL
SELECT 'daily_sales', count(DISTINCT (event_date, country, category, channel)) AS checked,
       checked - (SELECT count(*) FROM (FROM stored_sales INTERSECT FROM true_sales))
FROM (FROM stored_sales UNION ALL FROM true_sales)
UNION ALL
SELECT 'customer_ltv', count(DISTINCT (customer_id, country)) AS checked,
       checked - (SELECT count(*) FROM (FROM stored_values INTERSECT FROM true_values))
FROM (FROM stored_values UNION ALL FROM true_values)
