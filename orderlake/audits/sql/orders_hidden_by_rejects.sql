WITH bronze AS (SELECT * FROM order_events),
-- include: operators/refined_events,
rejected AS (
    SELECT * FROM judged WHERE is_valid IS NOT TRUE AND order_id <> '' AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, status) = 1
)
SELECT rejected.order_id,
       CASE WHEN kept.order_id IS NULL THEN 'missing' ELSE 'outdated' END AS effect,
       kept.status AS silver_status, kept.event_time AS silver_time, kept.gross_amount AS silver_amount,
       rejected.status AS rejected_status, rejected.event_time AS rejected_time
FROM rejected LEFT JOIN current_events AS kept ON rejected.order_id = kept.order_id
WHERE kept.order_id IS NULL OR rejected.event_time > kept.event_time
