WITH bronze AS (SELECT * FROM order_events),
-- include: operators/refined_events,
months AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', event_date) AS DATE) AS month_start FROM placements),
expected AS (SELECT customer_id, CAST(month_start + INTERVAL 1 MONTH AS DATE) AS month_start FROM months),
firsts AS (SELECT customer_id, min(month_start) AS first_month FROM months GROUP BY ALL),
calendar AS (
    SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM months
)
SELECT month_start,
       count(now) AS active,
       count(*) FILTER (month_start = first_month) AS new,
       count(*) FILTER (now AND before) AS retained,
       count(*) FILTER (before IS NULL AND month_start > first_month) AS won_back,
       count(*) FILTER (before AND now IS NULL) AS lapsed
FROM (SELECT *, true AS now FROM months)
FULL JOIN (SELECT *, true AS before FROM expected) USING (customer_id, month_start)
JOIN firsts USING (customer_id)
RIGHT JOIN calendar USING (month_start)
GROUP BY month_start
