WITH bronze AS (SELECT * FROM order_events),
-- include: operators/refined_events,
described AS (
    SELECT product_id, product_name, category, count(*) AS agreeing, min(event_time) AS earliest,
           max(event_time) AS latest
    FROM current_events
    GROUP BY ALL
)
SELECT product_id, product_name, category,
       CAST(sum(agreeing) OVER product AS BIGINT) AS orders,
       count(*) OVER product AS descriptions,
       agreeing / sum(agreeing) OVER product AS agreement,
       min(earliest) OVER product AS first_order_ts,
       max(latest) OVER product AS last_order_ts
FROM described
WINDOW product AS (PARTITION BY product_id)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY agreeing DESC, product_name, category) = 1
