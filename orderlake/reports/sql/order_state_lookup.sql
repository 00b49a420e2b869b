WITH questions AS (
    WITH bronze AS (SELECT * FROM order_updates),
    -- include: operators/refined_events
    SELECT DISTINCT order_id, event_time AS as_of FROM valid
),
versions AS (
    -- include: reports/order_history_intervals
)
SELECT questions.order_id, as_of, valid_from AS since, status, customer_id, gross_amount
FROM questions
ASOF LEFT JOIN (SELECT * FROM versions WHERE valid_to IS DISTINCT FROM valid_from) AS lasting
    ON questions.order_id = lasting.order_id AND as_of >= valid_from
