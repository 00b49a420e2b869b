-- From lines: each line that is not blank as a bronze row, with its landing time as ingest_ts.
objects AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(raw_line AS JSON)) = 'OBJECT' THEN TRY_CAST(raw_line AS JSON) END AS body
    FROM lines
    WHERE regexp_matches(raw_line, '\S')
),
bronze AS (
    SELECT body ->> 'order_id' AS order_id,
           body ->> 'customer_id' AS customer_id,
           body ->> 'product_id' AS product_id,
           body ->> 'product_name' AS product_name,
           body ->> 'category' AS category,
           body ->> 'channel' AS channel,
           body ->> 'status' AS status,
           CASE WHEN json_type(body, 'quantity') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(body ->> 'quantity' AS INTEGER) END AS quantity,
           CASE WHEN json_type(body, 'unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     OR (body ->> 'unit_price') IN ('NaN', 'Infinity', '-Infinity')
                THEN TRY_CAST(body ->> 'unit_price' AS DOUBLE) END AS unit_price,
           body ->> 'currency' AS currency,
           body ->> 'country' AS country,
           CASE WHEN json_type(body, 'event_time') IN ('BIGINT', 'UBIGINT')
                THEN to_timestamp(TRY_CAST(body ->> 'event_time' AS BIGINT))
                WHEN NOT regexp_matches(body ->> 'event_time', '^\d{4}-\d\d-\d\d') THEN NULL
                WHEN regexp_matches(body ->> 'event_time', 'T.*[Z+-]')
                THEN TRY_CAST(body ->> 'event_time' AS TIMESTAMPTZ)
                ELSE timezone('UTC', TRY_CAST(body ->> 'event_time' AS TIMESTAMP)) END AS event_time,
           body ->> 'ingest_batch' AS ingest_batch,
           landed_at AS ingest_ts,
           file_name AS source_file,
           line_id
    FROM objects
)
