WITH lines AS (SELECT * FROM landing_lines),
-- include: sources/parsed_lines,
-- include: operators/refined_events
SELECT 'bronze' AS table_name, count(*) AS row_count FROM bronze
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'daily_sales', count(DISTINCT (event_date, country, category, channel)) FROM live
UNION ALL SELECT 'customer_ltv', count(DISTINCT (customer_id, country)) FROM live
