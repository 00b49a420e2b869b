WITH bronze AS (SELECT * FROM order_events),
-- include: operators/refined_events
SELECT order_id, lag(order_id) OVER basket AS earlier_order_id, customer_id, product_id, event_time AS placed_ts,
       (epoch_us(event_time) - epoch_us(lag(event_time) OVER basket)) / 1e6 AS seconds_apart,
       currency = lag(currency) OVER basket AND cents = lag(cents) OVER basket AS same_amount
FROM placements
WHERE customer_id NOT IN ('CU-GUEST', '', 'CU-ERASED')
WINDOW basket AS (PARTITION BY customer_id, product_id ORDER BY event_time, order_id)
QUALIFY seconds_apart <= 3600
