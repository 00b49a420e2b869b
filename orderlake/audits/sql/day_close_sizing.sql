WITH bronze AS (SELECT * FROM order_events),
-- include: operators/refined_events,
arrivals AS (
    SELECT order_id, event_time, status, event_date, CAST(timezone('UTC', min(ingest_ts)) AS DATE) AS load_date
    FROM valid
    GROUP BY ALL
),
waited AS (SELECT *, unnest([0, 1, 2, 3, 5, 7, 14]) AS wait_days FROM arrivals)
SELECT wait_days, count(*) AS event_count,
       count(*) FILTER (load_date > event_date + wait_days) AS missing_events,
       missing_events / event_count AS missing_share,
       count(DISTINCT event_date) FILTER (load_date > event_date + wait_days) AS incomplete_dates
FROM waited
GROUP BY wait_days
