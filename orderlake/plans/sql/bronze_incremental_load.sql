SELECT file_name AS source_file,
       CASE WHEN min(landed_at) < TIMESTAMPTZ '2025-06-11 00:00:00+00' THEN 1
            WHEN min(landed_at) < TIMESTAMPTZ '2025-06-21 00:00:00+00' THEN 2
            ELSE 3 END AS load_no,
       count(*) FILTER (regexp_matches(raw_line, '\S')) AS row_count
FROM landing_lines
GROUP BY file_name
HAVING row_count > 0
