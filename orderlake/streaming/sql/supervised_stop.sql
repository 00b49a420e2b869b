WITH lines AS (SELECT * FROM stream_lines),
-- include: sources/parsed_lines,
-- include: operators/refined_events,
counted AS (SELECT * FROM silver),
-- include: operators/window_kpis
SELECT 'bronze' AS stage, 'caught_up' AS stop_reason, count(*) AS rows_stored FROM bronze
UNION ALL SELECT 'silver', 'caught_up', count(*) FROM silver
UNION ALL SELECT 'gold', 'caught_up', count(*) FROM closed_kpis
