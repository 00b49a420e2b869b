WITH bronze AS (SELECT * FROM order_events),
-- include: operators/refined_events,
ranked AS (
    SELECT *, list_position(['placed', 'paid', 'shipped', 'delivered', 'cancelled', 'returned'], status) AS step
    FROM silver
),
moves AS (
    SELECT order_id, status AS from_status, lead(status) OVER life AS to_status,
           epoch_us(lead(event_time) OVER life) - epoch_us(event_time) AS micros,
           lead(step) OVER life < step AS is_backward
    FROM ranked
    WINDOW life AS (PARTITION BY order_id ORDER BY event_time, step)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders,
       avg(micros) / 1e6 AS mean_seconds, max(micros) / 1e6 AS max_seconds, is_backward
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL
