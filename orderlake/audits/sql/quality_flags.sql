WITH bronze AS (SELECT * FROM order_events),
-- include: operators/refined_events
SELECT order_id, customer_id, product_id, category, channel, status, currency, country, event_time, gross_amount,
       dq_missing_keys, dq_invalid_measures, dq_invalid_enums, is_valid, dq_reason
FROM judged
