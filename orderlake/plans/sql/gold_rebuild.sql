WITH bronze AS (SELECT * FROM order_events),
-- include: operators/refined_events
SELECT country,
       count(DISTINCT (event_date, category, channel)) AS sales_rows,
       count(DISTINCT customer_id) AS ltv_rows,
       count(*) AS sales_orders,
       sum(cents) / 100 AS sales_revenue,
       count(*) AS ltv_orders,
       sum(cents) / 100 AS ltv_revenue
FROM live
GROUP BY country
