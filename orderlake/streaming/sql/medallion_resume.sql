-- Where valid copies within a run disagree, a stream may keep another one than this statement does.
WITH lines AS (SELECT * FROM stream_lines),
-- include: sources/parsed_lines,
-- include: operators/refined_events,
runs AS (SELECT *, ingest_ts >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AS in_second_run FROM judged),
stop AS (SELECT max(event_time) - INTERVAL 10 MINUTE AS watermark FROM runs WHERE NOT in_second_run),
counted AS (
    SELECT * FROM runs
    WHERE is_valid AND (in_second_run AND event_time <= (SELECT watermark FROM stop)) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY order_id, event_time, status ORDER BY in_second_run,
        -- include: operators/copy_precedence
    ) = 1
),
-- include: operators/window_kpis
SELECT * FROM closed_kpis
