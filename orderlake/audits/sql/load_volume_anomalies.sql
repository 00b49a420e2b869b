WITH loaded AS (SELECT CAST(timezone('UTC', ingest_ts) AS DATE) AS load_date, true AS present FROM order_events),
calendar AS (
    SELECT CAST(unnest(generate_series(min(load_date), greatest(max(load_date), DATE '2025-04-30'), INTERVAL 1 DAY))
                AS DATE) AS load_date
    FROM loaded
),
days AS (SELECT load_date, count(present) AS row_count FROM calendar LEFT JOIN loaded USING (load_date) GROUP BY ALL)
SELECT today.load_date, today.row_count,
       list(earlier.row_count ORDER BY earlier.row_count)[count(earlier.row_count) // 2 + 1] AS usual_rows,
       CASE WHEN today.row_count = 0 THEN 'missing'
            WHEN 1.4e0 * today.row_count < usual_rows THEN 'low'
            WHEN today.row_count > 1.4e0 * usual_rows THEN 'high'
            WHEN usual_rows IS NULL THEN 'unjudged'
            ELSE 'normal' END AS verdict
FROM days AS today LEFT JOIN days AS earlier ON today.load_date - earlier.load_date IN (7, 14, 21, 28)
GROUP BY today.load_date, today.row_count
