WITH bronze AS (SELECT * FROM stream_events),
-- include: operators/refined_events,
-- A row that is written again adds nothing: it was kept the first time, or is invalid.
written AS (
    SELECT *, CASE WHEN ingest_ts < TIMESTAMPTZ '2025-04-30 23:00:00+00' THEN 1
                   WHEN ingest_ts < TIMESTAMPTZ '2025-05-01 01:00:00+00' THEN 2
                   ELSE 4 END AS change_no
    FROM judged
),
timed AS (
    SELECT *, date_trunc('millisecond', max(event_time) OVER (
                  ORDER BY change_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
              )) - INTERVAL 10 MINUTE AS too_old
    FROM written
)
SELECT order_id, event_time, status, min(change_no) AS change_no
FROM timed
WHERE is_valid AND (too_old IS NULL OR event_time > too_old)
GROUP BY ALL
