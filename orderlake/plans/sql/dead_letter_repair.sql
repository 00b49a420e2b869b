WITH problems AS (
    -- include: audits/landing_parse_audit
),
lines AS (SELECT * FROM landing_lines),
-- include: sources/parsed_lines,
readings AS (
    SELECT line_id, landed_at,
           timezone('UTC', try_strptime(body ->> 'event_time', '%d/%m/%Y %H:%M')) AS day_first,
           timezone('UTC', try_strptime(body ->> 'event_time', '%m/%d/%Y %H:%M')) AS month_first
    FROM objects
    WHERE (body ->> 'event_time') LIKE '__/__/____ __:__'
),
plain_times AS (
    SELECT line_id, coalesce(day_first, month_first) AS plain_time
    FROM readings
    WHERE coalesce(day_first = month_first, true) AND plain_time <= landed_at
),
mended AS (
    SELECT line_id, bad_fields, bronze.* EXCLUDE (ingest_ts, source_file, line_id) REPLACE (
        coalesce(quantity, TRY_CAST(regexp_extract(body ->> 'quantity', '^(-?\d+)(\.0+)?$', 1) AS INTEGER)) AS quantity,
        coalesce(unit_price, TRY_CAST(regexp_extract(body ->> 'unit_price', '^-?\d+(\.\d+)?$') AS DOUBLE))
            AS unit_price,
        coalesce(event_time, plain_time) AS event_time
    )
    FROM bronze JOIN objects USING (line_id) JOIN problems USING (line_id) LEFT JOIN plain_times USING (line_id)
    WHERE problem = 'mistyped'
)
SELECT * FROM mended
WHERE (quantity IS NOT NULL OR bad_fields NOT LIKE '%quantity%')
  AND (unit_price IS NOT NULL OR bad_fields NOT LIKE '%unit_price%')
  AND (event_time IS NOT NULL OR bad_fields NOT LIKE '%event_time%')
