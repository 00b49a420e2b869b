-- From lines: the rows, dates and revenue of the four batch tables.
-- include: sources/parsed_lines,
-- include: operators/refined_events
SELECT 'bronze/orders' AS table_path, count(*) AS row_count, count(DISTINCT event_date) AS event_dates,
       CAST(NULL AS DOUBLE) AS revenue
FROM judged
UNION ALL
SELECT 'silver/orders', count(*), count(DISTINCT event_date), coalesce(sum(cents), 0) / 100 FROM silver
UNION ALL
SELECT 'gold/daily_sales', count(DISTINCT (event_date, country, category, channel)), count(DISTINCT event_date),
       coalesce(sum(cents), 0) / 100
FROM live
UNION ALL
SELECT 'gold/customer_ltv', count(DISTINCT (customer_id, country)), NULL, coalesce(sum(cents), 0) / 100 FROM live
