WITH lines AS (SELECT * FROM landing_lines),
-- include: sources/parsed_lines
SELECT * EXCLUDE (ingest_ts, source_file, line_id), CAST(timezone('UTC', event_time) AS DATE) AS event_date, source_file
FROM bronze
