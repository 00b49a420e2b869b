WITH bronze AS (SELECT * FROM order_events),
-- include: operators/refined_events,
fates AS (
    SELECT event_date,
           CASE WHEN is_valid IS NOT TRUE THEN 'rejected'
                WHEN row_number() OVER (PARTITION BY is_valid, order_id, event_time, status) > 1 THEN 'duplicate'
                WHEN rank() OVER (PARTITION BY is_valid, order_id ORDER BY event_time DESC, status) > 1
                    THEN 'superseded'
                WHEN status IN ('cancelled', 'returned') THEN 'lost'
                ELSE 'live' END AS fate
    FROM judged
)
SELECT event_date, count(*) AS bronze_rows,
       count(*) FILTER (fate = 'rejected') AS rejected_rows,
       count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
       count(*) FILTER (fate = 'superseded') AS superseded_rows,
       count(*) FILTER (fate = 'lost') AS lost_orders,
       count(*) FILTER (fate = 'live') AS live_orders
FROM fates
GROUP BY event_date
