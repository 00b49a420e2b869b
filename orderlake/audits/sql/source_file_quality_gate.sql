WITH bronze AS (SELECT * FROM order_events),
-- include: operators/refined_events
SELECT source_file,
       -- include: operators/reason_counts,
       (row_count - valid_rows) / row_count AS reject_rate,
       (row_count - valid_rows) * 5 <= row_count AS passed
FROM judged
GROUP BY source_file
