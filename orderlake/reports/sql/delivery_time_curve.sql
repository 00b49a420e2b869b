WITH bronze AS (SELECT * FROM order_events),
-- include: operators/refined_events,
endings AS (
    SELECT order_id, status AS ending, event_time AS ended FROM silver
    WHERE status IN ('delivered', 'cancelled') AND event_date < DATE '2025-05-01'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time, status DESC) = 1
),
watched AS (
    SELECT channel, ending,
           greatest(epoch_us(coalesce(ended, TIMESTAMPTZ '2025-05-01 00:00:00+00')) - epoch_us(event_time), 0)
               // 86400000000 AS age_days
    FROM placements LEFT JOIN endings USING (order_id)
    WHERE event_date < DATE '2025-05-01'
),
ages AS (
    SELECT channel, age_days,
           CAST(sum(count(*)) OVER (PARTITION BY channel ORDER BY age_days DESC) AS BIGINT) AS open_orders,
           count(*) FILTER (ending = 'delivered') AS delivered,
           count(*) FILTER (ending = 'cancelled') AS cancelled
    FROM watched
    GROUP BY channel, age_days
),
weighted AS (
    SELECT *,
           coalesce(product(1 - (delivered + cancelled) / open_orders) OVER (
               PARTITION BY channel ORDER BY age_days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), 1) / open_orders AS weight
    FROM ages
)
SELECT channel, CAST(age_days AS INTEGER) AS age_days, open_orders, delivered, cancelled,
       sum(weight * delivered) OVER by_age AS p_delivered,
       sum(weight * cancelled) OVER by_age AS p_cancelled
FROM weighted
WINDOW by_age AS (PARTITION BY channel ORDER BY age_days)
