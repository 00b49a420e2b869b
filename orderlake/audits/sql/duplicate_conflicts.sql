WITH bronze AS (SELECT * FROM order_events),
-- include: operators/refined_events
SELECT order_id, event_time, status, count(*) AS copies, count(DISTINCT source_file) AS file_count,
       count(DISTINCT (customer_id, product_id, category, channel, currency, country, quantity, unit_price)) > 1
           AS conflicting,
       min(gross_amount) AS min_amount, max(gross_amount) AS max_amount,
       min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen
FROM valid
GROUP BY ALL
HAVING count(*) > 1
