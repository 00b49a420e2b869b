WITH lines AS (SELECT * FROM landing_lines),
-- include: sources/parsed_lines,
fields AS (
    SELECT file_name, landed_at, field.key AS field_name, field.type AS sent_type
    FROM objects, json_each(body) AS field
    QUALIFY row_number() OVER (PARTITION BY line_id, field.key ORDER BY field.id DESC) = 1
)
SELECT field_name,
       CASE WHEN sent_type = 'VARCHAR' THEN 'string'
            WHEN sent_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(sent_type) END AS json_type,
       count(*) AS line_count, count(DISTINCT file_name) AS file_count,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       field_name IN ('order_id', 'customer_id', 'product_id', 'product_name', 'category', 'channel', 'status',
                      'quantity', 'unit_price', 'currency', 'country', 'event_time', 'ingest_batch') AS is_declared
FROM fields
GROUP BY ALL
