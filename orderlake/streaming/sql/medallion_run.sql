-- Where valid copies of an event disagree, a stream may keep another one than this statement does.
WITH lines AS (SELECT * FROM stream_lines),
-- include: sources/parsed_lines,
-- include: operators/refined_events,
counted AS (SELECT * FROM silver),
-- include: operators/window_kpis
SELECT * FROM closed_kpis
