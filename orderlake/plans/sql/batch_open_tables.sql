WITH first_run AS (
    WITH lines AS (SELECT * FROM landing_lines WHERE landed_at < TIMESTAMPTZ '2025-06-15 00:00:00+00'),
    -- include: operators/table_figures
),
second_run AS (
    WITH lines AS (SELECT * FROM landing_lines),
    -- include: operators/table_figures
)
SELECT unnest(['parquet', 'orc']) AS table_format, *
FROM (SELECT 1 AS run_no, * FROM first_run UNION ALL SELECT 2, * FROM second_run)
