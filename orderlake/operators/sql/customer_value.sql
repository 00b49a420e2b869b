SELECT customer_id, country,
       count(DISTINCT order_id) AS orders,
       sum(cents) / 100 AS lifetime_revenue,
       min(event_time) AS first_order_ts,
       max(event_time) AS last_order_ts
FROM live
GROUP BY ALL
