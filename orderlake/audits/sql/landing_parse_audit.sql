WITH lines AS (SELECT * FROM landing_lines),
-- include: sources/parsed_lines,
checked AS (
    SELECT line_id, file_name, raw_line, body,
           concat_ws(',',
               CASE WHEN event_time IS NULL AND json_type(body, 'event_time') <> 'NULL' THEN 'event_time' END,
               CASE WHEN quantity IS NULL AND json_type(body, 'quantity') <> 'NULL' THEN 'quantity' END,
               CASE WHEN unit_price IS NULL AND json_type(body, 'unit_price') <> 'NULL' THEN 'unit_price' END
           ) AS unread
    FROM objects JOIN bronze USING (line_id)
)
SELECT line_id, file_name, CASE WHEN body IS NULL THEN 'malformed' ELSE 'mistyped' END AS problem,
       nullif(unread, '') AS bad_fields, raw_line
FROM checked
WHERE body IS NULL OR unread <> ''
