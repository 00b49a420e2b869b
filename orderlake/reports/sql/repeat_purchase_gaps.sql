WITH bronze AS (SELECT * FROM order_events),
-- include: operators/refined_events,
gaps AS (
    SELECT category, customer_id IN ('CU-GUEST', '', 'CU-ERASED') AS is_shared_account,
           (epoch_us(lead(event_time) OVER purchases) - epoch_us(event_time)) / 86400e6 AS gap
    FROM placements
    WINDOW purchases AS (PARTITION BY customer_id ORDER BY event_time, order_id)
)
SELECT category, is_shared_account, count(*) AS orders, count(gap) AS followed_orders,
       list(gap ORDER BY gap)[(count(gap) + 1) // 2] AS p50_days,
       list(gap ORDER BY gap)[(9 * count(gap) + 9) // 10] AS p90_days
FROM gaps
GROUP BY ALL
